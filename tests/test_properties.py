"""Properties: input order does not matter; contract codes round-trip."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contango import schemas
from contango.functions import codes as FC
from contango.operators import bars as B
from contango.operators import catalog as C
from contango.operators.splice import Splice
from contango.sources import tables as T


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_input_order_does_not_matter(spark, sf001):
    bars = T.read_daily_bars(spark, T.table_path(sf001, "daily_bars"))
    shuffled = bars.repartition(7).orderBy(F.rand(11)).repartition(5)
    inst = T.read_instruments(spark, T.table_path(sf001, "instruments"))
    chain = C.contract_chain(C.chain_spec(inst, T.read_catalog(spark, T.table_path(sf001, "contract_catalog"))))

    def series(stored):
        return Splice(B.normalize_bars(B.current_bars(stored)), chain, checkpoint=False).variants()

    assert sorted(map(key, series(shuffled).collect())) == sorted(map(key, series(bars).collect()))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=1, max_size=3),
                          st.sampled_from(list(schemas.MONTH_LETTERS)), st.integers(1000, 9999)),
                min_size=1, max_size=200))
def test_codes_round_trip(spark, parts):
    df = spark.createDataFrame(parts, "symbol string, month_code string, year int")
    back = FC.parse_contract_codes(FC.format_contract_codes(df).select("code")).collect()
    assert sorted((r.symbol, r.month_code, r.year) for r in back) == sorted(parts)
