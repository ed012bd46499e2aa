import pytest

from folio import jobs
from folio.operators import audience as AU
from folio.operators import together as TG
from folio.operators import traffic as TF
from tests.oracle import assert_same_bag, duck, rows_of_duck, rows_of_spark


ADDED = [
    (jobs.author_popularity, AU.AUTHOR_POPULARITY_SQL),
    (jobs.new_book_uptake, AU.NEW_BOOK_UPTAKE_SQL),
    (jobs.reading_by_hour_of_day, TF.READING_BY_HOUR_OF_DAY_SQL),
    (jobs.device_platforms, TF.DEVICE_PLATFORMS_SQL),
    (jobs.books_read_together, TG.BOOKS_READ_TOGETHER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
def test_added_matches_sql(spark, data_root, scale, job, sql):
    d = f"{data_root}/{scale}"
    assert_same_bag(rows_of_spark(job(spark, d)), rows_of_duck(duck(d), sql), job.__name__)
