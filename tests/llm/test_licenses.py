import pytest

from rillwork.llm.license_templates import TEMPLATES, Template
from rillwork.llm.licenses import scan_licenses
from tests.llm.corpora import documents

MIT_LICENSE_TEXT = next(
    template.text for template in TEMPLATES if "hereby granted, free" in template.text
)


def matches(spark, texts: list, **options) -> list[list[dict]]:
    scanned_df = scan_licenses(documents(spark, texts).coalesce(1), **options)
    return scanned_df.toArrow().sort_by("doc_id")["matches"].to_pylist()


def test_detects_every_template_at_correct_offset(spark):
    matches_by_doc = matches(
        spark, [f"Zwölf wörter: {template.text.upper()}." for template in TEMPLATES]
    )
    for template_id, doc_matches in enumerate(matches_by_doc):
        (match,) = (match for match in doc_matches if match["template"] == template_id)
        assert match["label"] == TEMPLATES[template_id].label
        assert (match["first"], match["coverage"]) == (2, 1)


def test_reworded_notice_matches_unless_key_phrase_is_missing(spark):
    reworded = MIT_LICENSE_TEXT.replace(
        "any person", "any natural or legal party"
    ).replace("associated ", "")
    repeated = f"{MIT_LICENSE_TEXT}\n\n{MIT_LICENSE_TEXT}"
    missing_phrase = MIT_LICENSE_TEXT.replace("free of charge", "free of doubt")
    (match,), repeated_matches, missing_phrase_matches = matches(
        spark, [reworded, repeated, missing_phrase]
    )
    assert match["label"] == "mit" and 0.75 <= match["coverage"] < 1
    assert [(m["first"], m["last"]) for m in repeated_matches] == [(0, 28), (29, 57)]
    assert missing_phrase_matches == []


def test_license_name_does_not_match_across_documents(spark):
    assert matches(spark, ["the MIT", "license", None, "cc", "", "by"]) == [[]] * 6


def test_rare_words_have_higher_weight(spark):
    templates = [Template("x", "key common rare", ("key",))]
    texts = ["key common", "key rare", *["common"] * 30]
    without_rare, without_common = matches(spark, texts, templates=templates)[:2]
    assert without_rare == [] and without_common[0]["coverage"] > 0.85


def test_rejects_template_missing_its_key_phrase(spark):
    with pytest.raises(ValueError, match="lacks a key phrase"):
        matches(spark, ["a"], templates=[Template("x", "a b", ("c",))])
