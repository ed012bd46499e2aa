"""Reading and writing data at the edges: the source database, dated CSV dumps and lookup files."""
