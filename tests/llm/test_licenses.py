import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_documents_table,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import data_dir, read_records, rows
from tillroll.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from tillroll.llm.licenses import compute_idf, scan_licenses
from tillroll.llm.queries import license_labels


def reference_mentions(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    mentions = [
        (start, label)
        for name, label in FAMILY_NAMES.items()
        for start in range(len(words))
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("data", ["corpus", "odd"])
def test_mentions_match_reference_implementation(spark, tmp_path, capsys, data):
    rng = random.Random(8)
    fragments = [
        "GNU General Public ",
        "LICENSE",
        "license ",
        "apache\n",
        "CC-",
        "by ",
        "MIT_",
    ]
    fragments += ["é", "licenses ", " ", "mİt "]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by " * 20_000,
        "license",
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    folder = (
        data_dir("sf0.01")
        if data == "corpus"
        else write_tables(tmp_path, documents=make_documents_table(texts))
    )
    result_df = license_labels(spark, folder)
    actual = rows(result_df)
    records = read_records(folder, "documents")
    expected = sorted(
        (record["doc_id"], *reference_mentions(record["text"])) for record in records
    )
    assert [row[:6] for row in actual] == expected
    for *_, base_labels, labels, score in actual:
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_each_template_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(n, 7 + n)}\n# {template.text.upper()}\n{generate_text(n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    scanned = collect_sorted(scan_licenses(make_documents_df(spark, texts)))
    actual = [
        [(notice["label"], notice["score"]) for notice in row["notices"]]
        for row in scanned
    ]
    assert actual == [[(template.label, 1.0)] for template in TEMPLATES]


def test_matching_tolerates_small_edits_but_requires_word_order_and_key_phrases(spark):
    notice = next(template.text for template in TEMPLATES if template.label == "mit")
    texts = [
        notice.replace("any person", "any natural or legal person").replace(
            "associated", "related"
        ),
        notice.replace("without restriction", "with restriction"),
        f"without restriction {' '.join(notice.split()[::-1])} free of charge",
        notice.replace("to deal", f"{generate_text(1)} to deal"),
    ]
    fuzzy_matches, *other_matches = (
        row["notices"]
        for row in collect_sorted(scan_licenses(make_documents_df(spark, texts)))
    )
    assert [notice["label"] for notice in fuzzy_matches] == [
        "mit"
    ] and 0.6 < fuzzy_matches[0]["score"] < 1
    assert other_matches == [[], [], []]


def test_idf_uses_document_frequency(spark):
    idf = compute_idf(
        make_documents_df(spark, ["a a a b", "B c", None]), {"a", "b", "c", "d"}
    )
    assert idf["d"] > idf["a"] == idf["c"] > idf["b"]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    texts = ["All rights reserved", "", "CC0 1.0 Universal"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[1, 1, None])
    )
    actual = rows(scan_licenses(docs_df).select("doc_id", "notices.label"))
    assert actual == [(None, ("cc0-1.0",)), (1, ()), (1, ("all-rights-reserved",))]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            docs_df, [LicenseTemplate("own", "some notice", ("other words",))]
        )
