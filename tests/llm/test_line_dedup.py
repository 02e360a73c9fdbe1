import random
from collections import Counter, defaultdict

import pytest

from riskloom.llm import jobs, jobs_sql
from riskloom.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from tests.helpers import assert_matches_sql, get_physical_plan
from tests.llm.corpora import Doc, to_multiset, generate_text, with_conflicting_columns


def reference_line_dedup(docs, min_sites):
    def normalize_line(line):
        return line.strip(" \t\x0b\x0c\r")

    sites_by_line = defaultdict(set)
    for doc in docs:
        for line in filter(normalize_line, (doc.text or "").split("\n")):
            sites_by_line[normalize_line(line)] |= {doc.source} - {None}
    for doc in docs:
        lines = [] if doc.text is None else doc.text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[normalize_line(line)]) < min_sites
        ]
        yield doc.doc_id, doc.text and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


def test_removes_only_lines_meeting_min_sites_threshold(corpus, odd_docs):
    rng = random.Random(2)
    docs = [
        *odd_docs,
        *(
            Doc(
                1000 + n,
                f"Share this\n\n{generate_text(rng, 30)}\n Share this \r",
                source=f"site{n}",
            )
            for n in range(3)
        ),
        *(
            Doc(
                2000 + n,
                f"{generate_text(rng, 30)}\nOur own footer",
                source=f"site{n % 2}",
            )
            for n in range(40)
        ),
        Doc(3000, "Our own footer\nShare this", source=None),
        Doc(3001, "Share this"),
        Doc(3001, "Share this"),
        Doc(None, "Kept\nShare this"),
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(corpus(docs), "line", "doc", "site", "n_lines"),
        min_sites=3,
    )
    actual = to_multiset(cleaned_df, "doc_id", "text", "n_lines", "n_removed_lines")
    assert actual == Counter(reference_line_dedup(docs, 3))
    assert actual[3000, "Our own footer", 2, 1] == 1 and actual[3001, "", 1, 1] == 2
    assert to_multiset(cleaned_df, "line", "doc", "site") == {
        ("unrelated",) * 3: len(docs)
    }


def test_counts_are_exact_near_threshold_with_low_precision_sketches(corpus):
    site_counts = [5, 290, 299, 300, 301, 320, 2500]
    docs = [
        Doc(
            site,
            "\n".join(
                f"on {n_sites} sites" for n_sites in site_counts if site < n_sites
            ),
            source=f"site{site}",
        )
        for site in range(max(site_counts))
    ]
    lines = {
        row.occurrences: row
        for row in find_boilerplate_lines(
            corpus(docs), min_sites=300, sketch_bits=8
        ).collect()
    }
    assert sorted(lines) == [300, 301, 320, 2500]
    assert all(
        lines[n_sites].is_exact and lines[n_sites].n_sites == n_sites
        for n_sites in (300, 301, 320)
    )
    assert not lines[2500].is_exact and lines[2500].n_sites == pytest.approx(
        2500, rel=0.3
    )


def test_job_matches_sql_and_uses_no_python_udfs(spark, small_dir):
    cleaned_df = jobs.boilerplate_removal(spark, small_dir)
    assert_matches_sql(cleaned_df, jobs_sql.BOILERPLATE_REMOVAL, small_dir)
    assert cleaned_df.where(
        "n_removed_lines > 0"
    ).count() > 0 and "Python" not in get_physical_plan(cleaned_df)


def test_empty_corpus(corpus):
    assert remove_boilerplate(corpus([])).count() == 0
