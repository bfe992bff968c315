import random
import re

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.license_notices import LICENSE_NOTICES
from tillhouse.llm.licenses import ROWS_PER_BAND, TemplateIndex, scan_licenses
from tillhouse.llm.queries import license_scan

SAMPLE_LICENSE_LINES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "under the MIT License",
}


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(LICENSE_NOTICES, 0.8, 1e-4)


def normalize_text(text):
    return " ".join(re.findall(r"\w+", text.lower()))


def test_detects_licenses_in_sample_corpus(spark, corpus_dir, corpus):
    expected = [
        (
            row["doc_id"],
            [
                name
                for name, line in SAMPLE_LICENSE_LINES.items()
                if normalize_text(line) in normalize_text(row["text"])
            ],
        )
        for row in corpus
    ]
    assert any(names for _, names in expected)
    assert (
        collect_sorted_rows(license_scan(spark, corpus_dir), "doc_id", "licenses")
        == expected
    )


def test_each_notice_matches_only_its_own_license_at_every_offset(index):
    filler = generate_random_words(random.Random(9), 140)
    for name, notice in (
        (name, notice)
        for name, notices in LICENSE_NOTICES.items()
        for notice in notices
    ):
        texts = [
            " ".join([*filler[:offset], notice.upper(), *filler[offset:]])
            for offset in range(len(filler) + 1)
        ]
        length = len(normalize_text(notice).split())
        assert index.matches(pa.array(texts)) == [
            [(name, 1.0, offset, offset + length)] for offset in range(len(texts))
        ]


def test_edited_notices_match_iff_containment_meets_threshold():
    rng = random.Random(10)
    template = generate_random_words(rng, 60)
    texts = [
        generate_random_words(rng, rng.randrange(200))
        + apply_random_edits(rng, template, i % 10)
        for i in range(300)
    ]
    template_shingles = set(zip(template, template[1:], template[2:]))
    expected_scores = [
        len(template_shingles & set(zip(words, words[1:], words[2:])))
        / len(template_shingles)
        for words in texts
    ]
    matches_per_text = TemplateIndex({"own": [" ".join(template)]}, 0.8, 1e-6).matches(
        pa.array(map(" ".join, texts))
    )
    containments = [
        [match.containment for match in matches] for matches in matches_per_text
    ]
    assert containments == [
        [score] if score >= 0.8 else [] for score in expected_scores
    ]


def test_lsh_bands_meet_false_negative_bound_at_min_similarity(index):
    assert all(
        (1 - scale.least_similarity**ROWS_PER_BAND) ** scale.bands <= 1e-4
        for scale in index.scales
    )


def test_handles_edge_cases_and_detects_notice_at_end_of_long_text(spark):
    licensed_text = (
        "filler " * 100_000 + "All rights\nreserved. Released under the “MIT License”."
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "all rights", "reserved"]),
        (None, licensed_text),
        (None, licensed_text),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows, 1))
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses", "matches.start") == [
        *[(None, ["LicenseRef-All-Rights-Reserved", "MIT"], [100_000, 100_004])] * 2,
        *((doc_id, [], []) for doc_id, _ in rows[:-2]),
    ]
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_template_shorter_than_shingle_size():
    with pytest.raises(ValueError, match="MIT"):
        TemplateIndex({"MIT": ["MIT License"]}, 0.8, 1e-4)
