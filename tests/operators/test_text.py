"""Test text folding, text keys and the Bloom filter against Spark's built-in collation."""

import itertools

import pytest

from rollbook.functions.status import status_of
from rollbook.functions.text import collated, fold_text, is_blank, needs_collation
from rollbook.operators import text_keys
from rollbook.operators.bloom import BloomFilter
from rollbook.operators.text_keys import with_text_keys
from rollbook.sources.literals import literal_rows
from tests.support.tables import collect_column_by_key

# Under the collation, strings compare equal within a list and unequal across lists.
EQUIVALENCE_CLASSES = [
    ["José", "JOSE", "jose\u0301", "ｊｏｓｅ", "jo\u00adse"],
    ["jose "],
    ["straße", "STRASSE"],
    ["Søren", "soren"],
    ["Łukasz", "lukasz"],
    ["Ærø", "ærø"],
    ["Nguyễn", "nguyen"],
    ["Андрей", "АНДРЕЙ", "андреи\u0306"],
    ["андреи"],
    ["Οδυσσεύς", "ΟΔΥΣΣΕΥΣ"],
    ["さくら", "サクラ"],
    ["𠮷🌻"],
    ["", "\u0301", "\u200d"],
    [" "],
]


def texts(spark, values):
    return literal_rows(spark, "text string", [(value,) for value in values])


def test_folding_matches_collation_for_all_supported_characters(spark):
    code_points = itertools.chain(range(0xD800), range(0xE000, 0x30000))
    supported_df = (
        texts(spark, map(chr, code_points))
        .filter(~needs_collation("text"))
        .repartition(8)
    )
    # Include character pairs to catch collation expansions and contractions.
    alphabet = [row.text for row in supported_df.filter("text < '\u3000'").collect()]
    pairs_df = texts(spark, map("".join, itertools.product(alphabet, repeat=2)))
    folded_df = supported_df.union(pairs_df.repartition(8)).withColumn(
        "folded", fold_text("text")
    )

    assert folded_df.filter(collated("text") != collated("folded")).take(5) == []
    distinct_df = folded_df.select("folded").distinct()
    assert (
        distinct_df.groupBy(collated("folded")).count().filter("count > 1").take(5)
        == []
    )


@pytest.mark.parametrize("few", [0, 100])
def test_keys_match_iff_texts_are_equal_under_collation(spark, monkeypatch, few):
    monkeypatch.setattr(text_keys, "_FEW_UNCOMMON", few)
    variants = [*itertools.chain(*EQUIVALENCE_CLASSES), None]
    left_df, right_df = with_text_keys(
        ["text"], texts(spark, variants[::2]), texts(spark, variants[1::2])
    )
    keys = collect_column_by_key(left_df.unionByName(right_df), "text", "text_key")
    assert keys.pop(None) is None
    assert [len({keys[text] for text in group}) for group in EQUIVALENCE_CLASSES] == [
        1
    ] * len(EQUIVALENCE_CLASSES)
    assert len(set(keys.values())) == len(EQUIVALENCE_CLASSES)


@pytest.mark.parametrize(
    ("folded", "classes"), [(False, EQUIVALENCE_CLASSES), (True, [["Ñu", "NU"], [""]])]
)
def test_bloom_filter_matches_all_variants_with_few_false_positives(
    spark, folded, classes
):
    names_df = spark.range(20_000).selectExpr("id", "'name' || id AS text")
    stored_df = texts(spark, (variants[0] for variants in classes))
    stored_df = stored_df.union(names_df.filter("id < 10000").select("text"))
    bloom_filter = BloomFilter.of(stored_df, "text", folded)

    variants_df = bloom_filter.probe(
        texts(spark, itertools.chain(*classes)), "text", "seen"
    )
    assert all(collect_column_by_key(variants_df, "text", "seen").values())
    seen = collect_column_by_key(
        bloom_filter.probe(names_df, "text", "seen"), "id", "seen"
    )
    assert all(seen[n] for n in range(10_000))
    assert sum(seen[n] for n in range(10_000, 20_000)) < 50


def test_statuses_ignore_case_and_accents_but_not_spaces(spark):
    expected = {"ACTIVO": "ACTIVO", "actívo": "ACTIVO", "Inactivo": "INACTIVO"}
    expected |= dict.fromkeys(["ACTIVO ", "BLOQUEADO", "", None])
    statuses_df = texts(spark, expected).withColumn("status", status_of("text"))
    assert collect_column_by_key(statuses_df, "text", "status") == expected


def test_single_space_is_not_blank(spark):
    expected = {"": True, None: True, " ": False, "Ana": False}
    result_df = texts(spark, expected).withColumn("blank", is_blank("text"))
    assert collect_column_by_key(result_df, "text", "blank") == expected
