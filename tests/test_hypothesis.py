"""Generated inputs: the name split law and the contact token round trip."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shiftbook.functions import columns as C

NAMES = st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab ,éÑ-'.")), max_size=12)),
                 min_size=1, max_size=40)
IDS = st.lists(st.integers(min_value=0, max_value=2 ** 62), min_size=1, max_size=60, unique=True)


@settings(max_examples=15, deadline=None)
@given(NAMES)
def test_split_names_law(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select("name", C.split_last_name().alias("last"), C.split_first_name().alias("first")).collect()
    for r in rows:
        if r.name is None:
            assert r.last is None and r.first is None
        elif "," in r.name:
            assert r.last + "," + r.first == r.name and "," not in r.last
        else:
            assert r.last == r.name and r.first == r.name


@settings(max_examples=15, deadline=None)
@given(IDS)
def test_contact_token_round_trip(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "vanid bigint")
    rows = df.select("vanid", C.contact_token().alias("token")).collect()
    assert len({r.token for r in rows}) == len(rows)
    for r in rows:
        digits, check = r.token[:-1], r.token[-1]
        assert int(digits[::-1], 16) == r.vanid
        assert check == chr(ord("A") + r.vanid % 17)
        assert digits == digits.upper()


KEYED = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 3)), min_size=1, max_size=80)


@settings(max_examples=10, deadline=None)
@given(KEYED, KEYED)
def test_skew_safe_join_matches_plain_join(spark, big_rows, small_rows):
    from shiftbook.operators.skew import skew_safe_join
    from tests.helpers import rows_of
    big = spark.createDataFrame(big_rows, "k int, x int")
    small = spark.createDataFrame(small_rows, "k int, y int")
    for how in ("left", "inner", "left_anti"):
        cols = ["k", "x"] if how == "left_anti" else ["k", "x", "y"]
        got = skew_safe_join(big, small, ["k"], how).select(*cols)
        want = big.join(small, "k", how).select(*cols)
        assert rows_of(got.collect()) == rows_of(want.collect())
