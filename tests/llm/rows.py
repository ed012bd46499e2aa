"""Small tables for the tests. All texts, labels and URLs are made up here."""

import random

SYLLABLES = "ka lo mi ru te sa no vi pe du ba ri to le ga".split()


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def documents(spark, texts, ids=None):
    """Documents with further columns whose names an operator may use itself."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, word string, n int, size string")


#: Texts that trip up careless code.
ODD = [None, "", " ", "\n\n", "a", "  two  spaces ", "\u00a0x\u2003y", "tab\tand\x0bmore\x1cend", "é" * 50, "x" * 300_000,
       "same same same same", "<|endoftext|> inside", "mark ▁ here", "\x00 nul", "😀 emoji 😀", "MIXED Case Words"]
