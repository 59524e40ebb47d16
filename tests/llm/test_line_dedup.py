import pytest
from pyspark.sql import functions as F

from lotlake.llm import staging
from lotlake.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpora import LARGE_SCALE_SETTINGS, keeps_extra_columns, table
from tests.support import assert_rows_equal, collect_sorted_rows, settings

DOCS_SCHEMA = "doc_id bigint, source string, text string"


@pytest.mark.parametrize("most_broadcast_bytes", [-1, 1 << 20])
def test_removes_only_lines_meeting_distinct_site_threshold(
    spark, monkeypatch, most_broadcast_bytes
):
    monkeypatch.setattr(staging, "_MOST_BROADCAST_BYTES", most_broadcast_bytes)
    unique_lines = [f"line {i}" for i in range(30_000)]
    cases = [
        (
            1,
            "a",
            "Accept cookies\nours\n\nshared by two\nAccept cookies",
            "ours\n\nshared by two",
            2,
        ),
        (1, "a", "ours\nours\nours\n", "ours\nours\nours\n", 0),
        (
            None,
            "b",
            " Accept cookies\r\n\nshared by two\naccept cookies",
            "\nshared by two\naccept cookies",
            1,
        ),
        (2, None, "Accept cookies", "", 1),
        (2, None, "Accept cookies", "", 1),
        (3, "c", "\n \n", "\n \n", 0),
        (4, "c", "", "", 0),
        (5, "c", None, None, 0),
        (
            6,
            "a",
            "\nAccept cookies\n".join(unique_lines),
            "\n".join(unique_lines),
            len(unique_lines) - 1,
        ),
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        cleaned_df = remove_boilerplate(
            table(spark, DOCS_SCHEMA, [case[:3] for case in cases]), min_sites=3
        )
        assert_rows_equal(
            cleaned_df.select("doc_id", "text", "n_removed_lines"),
            [(case[0], *case[3:]) for case in cases],
        )
        assert keeps_extra_columns(cleaned_df)


def test_min_article_words_preserves_syndicated_articles(spark):
    article = "one two\n \nthree four\n"
    notice = "not found here"
    cases = [
        *((1, site, article, article, 0) for site in "abc"),
        *((2, site, notice, "", 1) for site in "abc"),
        (3, "a", f"as they say:\n{article}", "as they say:\n \n", 2),
        (4, "a", "only on one site", "only on one site", 0),
        (5, "a", None, None, 0),
    ]
    cleaned_df = remove_boilerplate(
        table(spark, DOCS_SCHEMA, [case[:3] for case in cases]),
        min_sites=3,
        min_article_words=4,
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_removed_lines"),
        [(case[0], *case[3:]) for case in cases],
    )


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [*range(280, 320), 20, 3_000]
    site_index = F.explode(F.sequence(F.lit(1), "spread")).alias("number")
    occurrences_df = table(
        spark, "spread int", [(site_count,) for site_count in site_counts]
    ).select("spread", site_index)
    docs_df = occurrences_df.selectExpr(
        "concat('line ', spread) AS text", "concat(spread, '-', number) AS source"
    )
    actual = collect_sorted_rows(
        find_boilerplate_lines(docs_df, min_sites=300, sketch_bits=7),
        "n_sites",
        "is_exact",
    )
    assert actual == [
        *((site_count, True) for site_count in range(300, 320)),
        (pytest.approx(3_000, rel=0.3), False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        remove_boilerplate(table(spark, DOCS_SCHEMA, [])).select("text"), []
    )


def test_rejects_min_sites_of_one(spark):
    with pytest.raises(ValueError, match="min_sites"):
        find_boilerplate_lines(table(spark, DOCS_SCHEMA, []), min_sites=1)
