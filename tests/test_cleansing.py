"""Cleansing rules: golden cases, idempotence of each filter and properties of the projection."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators import cleanse
from tests.helpers import raw_frame

# Made-up records: (input record, expected values after the whole cleansing projection).
GOLDEN = [
    ({"brewery_type": "MICRO "}, {"brewery_type": "micro "}),
    ({"phone": "+1 (555) 010-0199 x2"}, {"phone": "155501001992"}),
    ({"phone": "٣-½"}, {"phone": "٣½"}),
    ({"phone": "n/a"}, {"phone": ""}),
    ({"country": " United States. "}, {"country": "united states"}),
    ({"country": "Guinea-Bissau"}, {"country": "guineabissau"}),
    ({"state": "Baden-Württemberg 2"}, {"state": "baden-württemberg"}),
    ({"state": "Texas", "state_province": "Ohio"}, {"state": "texas"}),
    ({"state_province": "Texas"}, {"state": "Texas"}),
    ({"state": "", "state_province": "Texas"}, {"state": ""}),
    ({"state": "42", "state_province": "Texas"}, {"state": ""}),
    ({"state": "İzmir"}, {"state": "izmir"}),
    ({"city": "Coeur d'Alene"}, {"city": "Coeur dAlene"}),
    ({"city": "“Old” Town’s"}, {"city": "“Old Towns"}),
    ({"city": "New\tYork"}, {"city": "NewYork"}),
    ({"city": "Montre\u0301al"}, {"city": "Montreal"}),
    ({"city": " São  Paulo\u00a0"}, {"city": "São  Paulo\u00a0"}),
    ({"street": "1 Main St.", "address_1": "2 Old Rd"}, {"address_1": "1 Main St"}),
    ({"address_1": "12/14 Elm St."}, {"address_1": "1214 Elm St"}),
    ({"street": "", "address_1": "2 Old Rd"}, {"address_1": ""}),
    ({"address_2": " Unit #4 / B "}, {"address_2": "Unit 4 B"}),
    ({"address_3": "O'Neil\u00a0& Co., (A-1)"}, {"address_3": "O'Neil & Co, A-1"}),
    ({"name": " A.B.  #1 ", "postal_code": "01234-5", "latitude": 999.0},
     {"name": " A.B.  #1 ", "postal_code": "01234-5", "latitude": 999.0}),
    ({}, {"country": None, "state": None, "phone": None, "address_1": None}),
]


def test_golden_cases(spark):
    df = raw_frame(spark, [g[0] for g in GOLDEN])
    out = cleanse.silver_clean(df).collect()
    assert len(out) == len(GOLDEN)
    by_position = {i: r for i, r in enumerate(out)}
    # createDataFrame keeps row order for a local list, and the projection keeps it too.
    for i, (_, expected) in enumerate(GOLDEN):
        row = by_position[i].asDict()
        for k, v in expected.items():
            assert row[k] == v, (i, k, row[k], v)


def test_silver_columns(spark):
    df = raw_frame(spark, [{}])
    out = cleanse.silver_clean(df)
    assert out.columns == ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "postal_code",
                           "country", "longitude", "latitude", "phone", "website_url", "state"]


def test_cleansing_plan_has_no_shuffle_or_python(spark, data_dir):
    from strata.plans import cleansing
    plan = cleansing.silver_clean(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


FILTERS = [text.clean_phone, text.clean_country, text.clean_place, text.clean_address, text.collapse_spaces,
           text.trim_spaces, text.lower_full]

# Made-up strings mixing letters, digits, punctuation and Unicode spaces, dashes and quotes.
unicode_text = st.text(alphabet=st.sampled_from(list("aZé1٣½ -–—“”’'&,./#()\t\n  ́İΣx")), max_size=30)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), unicode_text), min_size=1, max_size=8))
def test_each_filter_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in FILTERS:
        once = df.select(fn("v").alias("v"))
        twice = once.select(fn("v").alias("v"))
        assert [r.v for r in once.collect()] == [r.v for r in twice.collect()], fn.__name__


@settings(max_examples=8, deadline=None)
@given(st.lists(st.fixed_dictionaries({"state": st.one_of(st.none(), unicode_text),
                                       "country": st.one_of(st.none(), unicode_text),
                                       "address_2": st.one_of(st.none(), unicode_text)}), max_size=10))
def test_cleansing_keeps_rows_and_nulls(spark, records):
    df = raw_frame(spark, records)
    out = cleanse.silver_clean(df).collect()
    assert len(out) == len(records)
    for rec, row in zip(records, out):
        assert (row["country"] is None) == (rec["country"] is None)
        assert (row["address_2"] is None) == (rec["address_2"] is None)
        if row["address_2"] is not None:
            assert "  " not in row["address_2"]


def test_keep_pattern_escapes_literals():
    assert text.keep_pattern("N") == r"[^\p{N}]"
    assert text.ADDRESS_PATTERN == r"[^\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}\&\'\,]"


@pytest.mark.parametrize("value,expected", [(" x ", " x "), ("  x  ", "x"), ("   ", "")])
def test_trim_removes_only_ascii_space(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text.trim_spaces(F.col("v"))).first()[0] == expected
