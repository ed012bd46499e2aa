import pytest

from folio import jobs
from folio.operators import reports as R
from folio.operators import summaries as A
from tests.oracle import assert_same_bag, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.page_reads, A.PAGE_READS_SQL),
    (jobs.search_term, A.SEARCH_REQUESTS_SQL),
    (jobs.reading_by_country, A.READING_BY_COUNTRY_SQL),
    (jobs.reading_by_language, A.READING_BY_LANGUAGE_SQL),
    (jobs.reading_by_gender, A.READING_BY_GENDER_SQL),
    (jobs.search_summary, A.SEARCH_SUMMARY_SQL),
    (jobs.pages_by_client, A.PAGES_BY_CLIENT_SQL),
    (jobs.pages_by_user, A.PAGES_BY_USER_SQL),
    (jobs.top_country_titles, R.TOP_COUNTRY_TITLES_SQL),
    (jobs.top_languages, R.TOP_LANGUAGES_SQL),
    (jobs.gender_report, R.GENDER_REPORT_SQL),
    (jobs.top_search_terms, R.TOP_SEARCH_TERMS_SQL),
    (jobs.top_clients, R.TOP_CLIENTS_SQL),
    (jobs.top_users, R.TOP_USERS_SQL),
    (jobs.gender_share, R.GENDER_SHARE_SQL),
    (jobs.top_titles_per_country, R.TOP_TITLES_PER_COUNTRY_SQL),
    (jobs.top_titles_per_language, R.TOP_TITLES_PER_LANGUAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    d = f"{data_root}/{scale}"
    assert_same_bag(rows_of_spark(job(spark, d)), rows_of_duck(duck(d), sql), job.__name__)


LARGE_BOOK_CASES = [
    (lambda t: A.reading_by_country(t.request_log, t.book, t.countries, book_max_rows=0),
     A.READING_BY_COUNTRY_SQL, "reading_by_country"),
    (lambda t: A.reading_by_language(t.request_log, t.book, t.languages, book_max_rows=0),
     A.READING_BY_LANGUAGE_SQL, "reading_by_language"),
    (lambda t: A.reading_by_gender(t.request_log, t.book, t.app_user, t.gender, book_max_rows=0),
     A.READING_BY_GENDER_SQL, "reading_by_gender"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("build,sql,name", LARGE_BOOK_CASES, ids=[c[2] for c in LARGE_BOOK_CASES])
def test_large_book_table_path_matches_sql(spark, data_root, scale, build, sql, name):
    """A book table past the broadcast bound takes the count-then-join path; same result."""
    from folio.tables import Tables
    d = f"{data_root}/{scale}"
    assert_same_bag(rows_of_spark(build(Tables(spark, d))), rows_of_duck(duck(d), sql), name)


def test_large_book_table_is_joined_after_counting(spark, data_root):
    from folio.functions import dimensions as D
    from folio.tables import Tables
    t = Tables(spark, f"{data_root}/sf0.01")
    reads = A.page_reads(t.request_log)
    plan = D.with_book_counted(reads, t.book, ["client_id"], ["title"], max_rows=0)._jdf \
        .queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [book_id" in plan[join_at:], plan
    assert "BroadcastHint" not in plan and "broadcast" not in plan.lower(), plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("book_max_rows", [None, 0])
def test_summaries_from_shared_read_counts_match_sql(spark, data_root, scale, book_max_rows):
    """The refresh computes three summaries from one count of page reads; same rows."""
    from folio.tables import Tables
    d = f"{data_root}/{scale}"
    t = Tables(spark, d)
    counts = A.page_read_counts(t.request_log)
    out = A.summaries_from_counts(counts, t.book, t.app_user, t.countries, t.languages, t.gender, book_max_rows)
    con = duck(d)
    for name, sql in [("reading_by_country", A.READING_BY_COUNTRY_SQL),
                      ("reading_by_language", A.READING_BY_LANGUAGE_SQL),
                      ("reading_by_gender", A.READING_BY_GENDER_SQL)]:
        assert_same_bag(rows_of_spark(out[name]), rows_of_duck(con, sql), name)
