"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

The SQL runs over views named after the input tables (instruments,
contract_catalog, daily_bars, downloads). It is written independently of the
Spark operators: the two recurrences (open-interest rolls and admission of
contracts) are recursive CTEs, the EMA is its textbook weighted recursion
over row positions, and as-of lookups use ranked joins.
"""

from __future__ import annotations

# As-of date of the refresh run and parameters of the parameterised jobs.
AS_OF = "2027-01-05"
PREFIX = "A"
HISTORY_CODE = "ZRZ2026"
BASE_URL = "https://vendor.example/api/v3/datasets"

# Current bars: each contract's latest load, copies removed.
CURRENT_BARS_SQL = """
SELECT DISTINCT ON (code, trade_date) code, trade_date, open, high, low, "last", change, settle, volume,
       open_interest, loaded_at
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY code) AS latest FROM daily_bars)
WHERE loaded_at = latest
"""

# Stored codes that name a delivery month: six or more characters, a month letter fifth from the end, four digits at the end.
_SHAPE = ("length({c}) >= 6 AND strpos('FGHJKMNQUVXZ', substr({c}, length({c}) - 4, 1)) > 0 "
          "AND regexp_full_match(right({c}, 4), '[0-9]{{4}}')")

# A single contract, not a spread of two.
_SINGLE = "regexp_full_match(code, '[A-Za-z0-9]+[FGHJKMNQUVXZ][0-9]{4}')"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


NORMALIZE_BARS_SQL = f"""
SELECT substr(code, 1, length(code) - 5) AS symbol, code, substr(code, length(code) - 4, 1) AS month_code,
       CAST(right(code, 4) AS INTEGER) AS year, trade_date,
       {_nan('open')} AS open, {_nan('high')} AS high, {_nan('low')} AS low,
       coalesce({_nan('"last"')}, {_nan('settle')}) AS close,
       {_nan('volume')} AS volume, {_nan('open_interest')} AS open_interest
FROM ({CURRENT_BARS_SQL}) cur
WHERE {_SHAPE.format(c='code')}
"""

CHAIN_SPEC_SQL = """
SELECT i.symbol, i.name, i.priced_cycle, i.start_year AS first_year,
       max(CAST(right(c.code, 4) AS INTEGER)) AS last_year
FROM instruments i JOIN contract_catalog c
  ON starts_with(c.code, i.symbol || right(i.priced_cycle, 1))
 AND length(c.code) = length(i.symbol) + 5
 AND regexp_full_match(right(c.code, 4), '[0-9]{4}')
GROUP BY i.symbol, i.name, i.priced_cycle, i.start_year
"""

CONTRACT_CHAIN_SQL = f"""
SELECT symbol, CAST((year - first_year) * length(priced_cycle) + pos - 1 AS INTEGER) AS seq,
       symbol || substr(priced_cycle, pos, 1) || lpad(CAST(year AS VARCHAR), 4, '0') AS code,
       substr(priced_cycle, pos, 1) AS month_code, CAST(year AS INTEGER) AS year
FROM (SELECT *, unnest(generate_series(1, length(priced_cycle))) AS pos
      FROM (SELECT *, unnest(generate_series(first_year, last_year)) AS year FROM ({CHAIN_SPEC_SQL}) s) y) p
"""

# The splice of every symbol and rule, as a chain of CTEs; queries append a final SELECT.
SPLICE_CTES_TEMPLATE = """
WITH RECURSIVE
b AS ({bars}),
chain AS ({CHAIN}),
life AS (SELECT code, min(trade_date) AS first_date, max(trade_date) AS last_date FROM b GROUP BY code),
cc AS (
  SELECT ch.symbol, ch.seq AS chain_seq,
         CAST(row_number() OVER (PARTITION BY ch.symbol ORDER BY ch.seq) - 1 AS INTEGER) AS i,
         count(*) OVER (PARTITION BY ch.symbol) AS n, ch.code,
         lead(ch.code) OVER (PARTITION BY ch.symbol ORDER BY ch.seq) AS next_code, l.first_date, l.last_date
  FROM chain ch JOIN life l ON l.code = ch.code
),
bi AS (SELECT b.*, cc.i FROM b JOIN cc ON cc.code = b.code),
xo AS (
  SELECT c.symbol, c.i AS seq, c.code, n.code AS next_code, c.trade_date, c.open_interest,
         n.open_interest AS next_open_interest
  FROM bi c JOIN bi n ON n.symbol = c.symbol AND n.i = c.i + 1 AND n.trade_date = c.trade_date
  WHERE c.open_interest IS NOT NULL AND n.open_interest IS NOT NULL AND n.open_interest > c.open_interest
),
oi_rec(symbol, seq, roll_date, from_crossover) AS (
  SELECT c.symbol, c.i,
         coalesce((SELECT min(x.trade_date) FROM xo x WHERE x.symbol = c.symbol AND x.seq = c.i
                   AND x.trade_date > DATE '1900-01-01'), c.last_date),
         (SELECT min(x.trade_date) FROM xo x WHERE x.symbol = c.symbol AND x.seq = c.i
                   AND x.trade_date > DATE '1900-01-01') IS NOT NULL
  FROM cc c WHERE c.i = 0 AND c.n > 1
  UNION ALL
  SELECT c.symbol, c.i,
         coalesce((SELECT min(x.trade_date) FROM xo x WHERE x.symbol = c.symbol AND x.seq = c.i
                   AND x.trade_date > r.roll_date), c.last_date),
         (SELECT min(x.trade_date) FROM xo x WHERE x.symbol = c.symbol AND x.seq = c.i
                   AND x.trade_date > r.roll_date) IS NOT NULL
  FROM oi_rec r JOIN cc c ON c.symbol = r.symbol AND c.i = r.seq + 1
  WHERE c.i < c.n - 1
),
rolls_all AS (
  SELECT symbol, 'expiration' AS roll_rule, i AS seq, code, next_code, last_date AS roll_date FROM cc WHERE i < n - 1
  UNION ALL
  SELECT symbol, 'exp_month', i, code, next_code, CAST(date_trunc('month', last_date - INTERVAL 1 DAY) AS DATE)
  FROM cc WHERE i < n - 1
  UNION ALL
  SELECT r.symbol, 'open_interest', r.seq, c.code, c.next_code, r.roll_date
  FROM oi_rec r JOIN cc c ON c.symbol = r.symbol AND c.i = r.seq
),
marks AS (
  SELECT *, roll_date = lag(roll_date) OVER (PARTITION BY symbol, roll_rule ORDER BY seq) AS rep FROM rolls_all
),
stops AS (SELECT symbol, roll_rule, min(seq) FILTER (WHERE rep) AS k FROM marks GROUP BY symbol, roll_rule),
sched AS (
  SELECT m.symbol, m.roll_rule, m.seq, m.code AS from_code, m.next_code AS to_code, m.roll_date
  FROM marks m JOIN stops s ON s.symbol = m.symbol AND s.roll_rule = m.roll_rule
  WHERE s.k IS NULL OR m.seq <= s.k - 2
),
kk AS (SELECT symbol, roll_rule, count(*) AS k FROM sched GROUP BY symbol, roll_rule),
items AS (
  SELECT c.symbol, r.roll_rule, c.i, c.code, c.first_date, c.last_date, s.roll_date, coalesce(kk.k, 0) AS k
  FROM cc c CROSS JOIN (VALUES ('expiration'), ('open_interest'), ('exp_month')) r(roll_rule)
  LEFT JOIN sched s ON s.symbol = c.symbol AND s.roll_rule = r.roll_rule AND s.seq = c.i
  LEFT JOIN kk ON kk.symbol = c.symbol AND kk.roll_rule = r.roll_rule
),
seg_rec(symbol, roll_rule, i, admitted, entry_date, e_next, code, roll_date) AS (
  SELECT symbol, roll_rule, i, true, first_date, roll_date, code, roll_date FROM items WHERE i = 0
  UNION ALL
  SELECT it.symbol, it.roll_rule, it.i, it.last_date >= r.e_next,
         CASE WHEN it.last_date >= r.e_next THEN r.e_next END,
         CASE WHEN it.last_date >= r.e_next THEN it.roll_date ELSE r.e_next END,
         it.code, it.roll_date
  FROM seg_rec r JOIN items it ON it.symbol = r.symbol AND it.roll_rule = r.roll_rule AND it.i = r.i + 1
  WHERE it.i <= it.k
),
segs AS (
  SELECT symbol, roll_rule, CAST(i AS INTEGER) AS seq, code, entry_date,
         CASE WHEN i = max(i) OVER (PARTITION BY symbol, roll_rule) THEN NULL ELSE roll_date END AS roll_date,
         roll_date AS r
  FROM seg_rec WHERE admitted
),
st AS (
  SELECT s.symbol, s.roll_rule, s.seq, bi.code, bi.trade_date, bi.open, bi.high, bi.low, bi.close, bi.volume,
         bi.open_interest
  FROM segs s JOIN bi ON bi.symbol = s.symbol AND bi.i = s.seq AND bi.trade_date >= s.entry_date
),
series AS (
  SELECT symbol, roll_rule, trade_date, seq, code, open, high, low, close, volume, open_interest
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, roll_rule, trade_date ORDER BY seq DESC) AS rn FROM st)
  WHERE rn = 1
),
pr AS (
  SELECT *, lag(code) OVER w AS exit_code, lag(seq) OVER w AS pseq,
         lag(greatest(entry_date, r)) OVER w AS exit_from
  FROM segs WINDOW w AS (PARTITION BY symbol, roll_rule ORDER BY seq)
),
en AS (
  SELECT pr.symbol, pr.roll_rule, pr.seq, bi.trade_date, bi.close,
         row_number() OVER (PARTITION BY pr.symbol, pr.roll_rule, pr.seq ORDER BY bi.trade_date) AS rn
  FROM pr JOIN bi ON bi.symbol = pr.symbol AND bi.i = pr.seq AND bi.trade_date >= pr.entry_date
  WHERE pr.exit_code IS NOT NULL
),
ex AS (
  SELECT pr.symbol, pr.roll_rule, pr.seq, bi.trade_date, bi.close,
         row_number() OVER (PARTITION BY pr.symbol, pr.roll_rule, pr.seq ORDER BY bi.trade_date) AS rn
  FROM pr JOIN bi ON bi.symbol = pr.symbol AND bi.i = pr.pseq AND bi.trade_date >= pr.exit_from
  WHERE pr.exit_code IS NOT NULL
),
legs AS (
  SELECT pr.symbol, pr.roll_rule, pr.seq, en.trade_date AS entry_date, en.close AS entry_close, pr.exit_code,
         ex.trade_date AS exit_date, ex.close AS exit_close
  FROM pr
  LEFT JOIN en ON en.symbol = pr.symbol AND en.roll_rule = pr.roll_rule AND en.seq = pr.seq AND en.rn = 1
  LEFT JOIN ex ON ex.symbol = pr.symbol AND ex.roll_rule = pr.roll_rule AND ex.seq = pr.seq AND ex.rn = 1
  WHERE pr.exit_code IS NOT NULL
),
gaps AS (
  SELECT symbol, roll_rule, seq, entry_date AS gap_date,
         CASE WHEN entry_close IS NOT NULL AND exit_close IS NOT NULL THEN entry_close - exit_close ELSE 0.0 END AS gap
  FROM legs
),
gap_per_date AS (
  SELECT symbol, roll_rule, gap_date, gap
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, roll_rule, gap_date ORDER BY seq DESC) AS rn FROM gaps)
  WHERE rn = 1
),
audit AS (
  SELECT s.*, coalesce(g.gap, 0.0) AS gap,
         coalesce(sum(coalesce(g.gap, 0.0)) OVER (PARTITION BY s.symbol, s.roll_rule ORDER BY s.trade_date
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0.0) AS adjustment
  FROM series s LEFT JOIN gap_per_date g
    ON g.symbol = s.symbol AND g.roll_rule = s.roll_rule AND g.gap_date = s.trade_date
),
variants AS (
  SELECT symbol, roll_rule, false AS backadjusted, trade_date, code, open, high, low, close, volume, open_interest
  FROM audit
  UNION ALL
  SELECT symbol, roll_rule, true, trade_date, code, open + adjustment, high + adjustment, low + adjustment,
         close + adjustment, volume, open_interest
  FROM audit
),
report AS (
  SELECT symbol, trade_date, code, open, high, low, close, volume, open_interest
  FROM series WHERE roll_rule = 'open_interest'
)
"""


def _splice(select: str, bars: str = NORMALIZE_BARS_SQL) -> str:
    return SPLICE_CTES_TEMPLATE.replace("{bars}", bars).replace("{CHAIN}", CONTRACT_CHAIN_SQL) + select


# EMA of close with span 20 and at least 20 closes: the weighted recursion over row positions.
EMA_W = "(CAST(19 AS DOUBLE) / 21)"


def _ema_ctes(source: str, key: list[str]) -> str:
    """CTEs `ser` and `ema_rec` computing the EMA of `close` over `source` per `key`."""
    k = ", ".join(key)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in key)
    sel = ", ".join(f"s.{c}" for c in key)
    return f""",
ser AS (
  SELECT {k}, trade_date, close, row_number() OVER (PARTITION BY {k} ORDER BY trade_date) - 1 AS t FROM {source}
),
ema_rec({k}, t, trade_date, close, num, den, cnt) AS (
  SELECT {k}, t, trade_date, close, CAST(coalesce(close, 0) AS DOUBLE), CAST(CASE WHEN close IS NULL THEN 0 ELSE 1 END AS DOUBLE),
         CASE WHEN close IS NULL THEN 0 ELSE 1 END
  FROM ser WHERE t = 0
  UNION ALL
  SELECT {sel}, s.t, s.trade_date, s.close, CAST({EMA_W} * r.num + coalesce(s.close, 0) AS DOUBLE),
         CAST({EMA_W} * r.den + CASE WHEN s.close IS NULL THEN 0 ELSE 1 END AS DOUBLE),
         r.cnt + CASE WHEN s.close IS NULL THEN 0 ELSE 1 END
  FROM ema_rec r JOIN ser s ON {on} AND s.t = r.t + 1
),
ema_out AS (SELECT {k}, trade_date, close, CASE WHEN cnt >= 20 THEN num / den END AS ema FROM ema_rec)
"""


def _period_ctes(source: str, key: list[str], timeframe: str, name: str) -> str:
    """CTE `name` with the bars of `timeframe` over `source` per `key`, empty periods included."""
    k = ", ".join(key)
    if timeframe == "weekly":
        pe = "CAST(trade_date + CAST(7 - isodow(trade_date) AS INTEGER) AS DATE)"
        cal = "unnest(generate_series(lo, hi, INTERVAL 7 DAY))"
        fix = "CAST(p AS DATE)"
    else:
        pe = "last_day(trade_date)"
        cal = ("unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), "
               "CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH))")
        fix = "last_day(CAST(p AS DATE))"
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM c.{c}" for c in key)
    sel = ", ".join(f"c.{c}" for c in key)
    return f""",
{name}_agg AS (
  SELECT {k}, {pe} AS period_end,
         arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close,
         coalesce(sum(volume), 0.0) AS volume,
         arg_max(open_interest, trade_date) FILTER (WHERE open_interest IS NOT NULL) AS open_interest
  FROM {source} GROUP BY ALL
),
{name}_cal AS (
  SELECT {k}, {fix} AS period_end
  FROM (SELECT {k}, {cal} AS p
        FROM (SELECT {k}, min(period_end) AS lo, max(period_end) AS hi FROM {name}_agg GROUP BY ALL))
),
{name} AS (
  SELECT {sel}, c.period_end, a.open, a.high, a.low, a.close, coalesce(a.volume, 0.0) AS volume, a.open_interest,
         a.period_end IS NULL AS is_empty
  FROM {name}_cal c LEFT JOIN {name}_agg a ON {on} AND a.period_end = c.period_end
)
"""


_TRACKED = """
SELECT i.symbol, c.code, c.to_date FROM contract_catalog c JOIN instruments i
  ON starts_with(c.code, i.symbol) AND length(c.code) = length(i.symbol) + 5
"""

_SELECTED = f"""
SELECT 'full' AS mode, symbol, code, to_date FROM ({_TRACKED}) t WHERE to_date IS NOT NULL
UNION ALL
SELECT 'update', symbol, code, to_date FROM ({_TRACKED}) t
WHERE to_date IS NOT NULL AND to_date >= DATE '{AS_OF}' - INTERVAL 91 DAY
"""

ORACLE_SQL: dict[str, str] = {
    "read_instruments": "SELECT * FROM instruments",
    "read_catalog": "SELECT code, to_date FROM contract_catalog",
    "contracts_with_prefix": f"SELECT code, to_date FROM contract_catalog WHERE starts_with(code, '{PREFIX}')",
    "active_contracts": f"""SELECT code, to_date FROM contract_catalog
                            WHERE to_date >= DATE '{AS_OF}' - INTERVAL 91 DAY""",
    "select_contracts": _SELECTED,
    "count_contracts": f"""SELECT m.mode, CAST(count(s.code) AS BIGINT) AS contracts
                           FROM (VALUES ('full'), ('update')) m(mode) LEFT JOIN ({_SELECTED}) s ON s.mode = m.mode
                           GROUP BY m.mode""",
    "catalog_quarantine": f"SELECT code, symbol FROM ({_TRACKED}) t WHERE to_date IS NULL",
    "fetch_manifest": f"""SELECT code, symbol, '{BASE_URL}/CME/' || code || '.csv?order=asc' AS url,
                                 'data/raw_csv/futures/' || symbol || '/daily/' || code || '.csv' AS storage_key
                          FROM ({_SELECTED}) s WHERE mode = 'update'""",
    "first_n_rows": "SELECT code, name, to_date FROM contract_catalog ORDER BY code LIMIT 5",
    "parse_contract_codes": f"""
        SELECT code,
               CASE WHEN {_SINGLE} THEN substr(code, 1, length(code) - 5) END AS symbol,
               CASE WHEN {_SINGLE} THEN substr(code, length(code) - 4, 1) END AS month_code,
               CASE WHEN {_SINGLE} THEN CAST(right(code, 4) AS INTEGER) END AS year
        FROM contract_catalog""",
    "chain_spec": CHAIN_SPEC_SQL,
    "contract_chain": CONTRACT_CHAIN_SQL,
    "format_contract_codes": f"SELECT symbol, month_code, year, code FROM ({CONTRACT_CHAIN_SQL}) c",
    "current_bars": CURRENT_BARS_SQL,
    "normalize_bars": NORMALIZE_BARS_SQL,
    "contract_history": f"""SELECT code, trade_date, open, high, low, close, volume, open_interest
                            FROM ({NORMALIZE_BARS_SQL}) b WHERE code = '{HISTORY_CODE}'""",
    "contract_lifetimes": f"""
        SELECT code, symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
               CAST(count(*) AS BIGINT) AS bars, CAST(count(open_interest) AS BIGINT) AS bars_with_oi,
               CAST(count(close) AS BIGINT) AS bars_with_close
        FROM ({NORMALIZE_BARS_SQL}) b GROUP BY code, symbol""",
    "date_labels": f"""
        SELECT trade_date, strftime(trade_date, '%b %-d') AS daily_label, strftime(trade_date, '%b %y''') AS weekly_label,
               strftime(trade_date, '%b %Y') AS monthly_label, strftime(trade_date, '%m/%-d/%y') AS title_date,
               strftime(trade_date, '%m_%d_%y') AS stamp
        FROM (SELECT DISTINCT trade_date FROM ({NORMALIZE_BARS_SQL}) b) d""",
    "missing_chain_contracts": f"""
        SELECT c.symbol, c.seq, c.code, c.code IN (SELECT code FROM contract_catalog) AS in_catalog
        FROM ({CONTRACT_CHAIN_SQL}) c WHERE c.code NOT IN (SELECT code FROM ({NORMALIZE_BARS_SQL}) b)""",
    "open_interest_crossovers": _splice("SELECT * FROM xo"),
    "roll_dates_expiration": _splice(
        "SELECT symbol, seq, code, roll_date FROM rolls_all WHERE roll_rule = 'expiration'"),
    "roll_dates_exp_month": _splice(
        "SELECT symbol, seq, code, roll_date FROM rolls_all WHERE roll_rule = 'exp_month'"),
    "roll_dates_open_interest": _splice(
        "SELECT r.symbol, r.seq, c.code, r.roll_date, r.from_crossover FROM oi_rec r "
        "JOIN cc c ON c.symbol = r.symbol AND c.i = r.seq"),
    "roll_schedule": _splice("SELECT * FROM sched"),
    "chain_segments": _splice("SELECT symbol, roll_rule, seq, code, entry_date, roll_date FROM segs"),
    "stitch_contracts": _splice("SELECT * FROM st"),
    "dedupe_latest_contract": _splice("SELECT * FROM series"),
    "roll_legs": _splice("SELECT * FROM legs"),
    "roll_gaps": _splice("SELECT * FROM gaps"),
    "attach_gaps": _splice("SELECT symbol, roll_rule, trade_date, code, close, gap FROM audit"),
    "cumulative_adjustment": _splice("SELECT symbol, roll_rule, trade_date, gap, adjustment FROM audit"),
    "back_adjust": _splice(
        "SELECT symbol, roll_rule, trade_date, code, open + adjustment AS open, high + adjustment AS high, "
        "low + adjustment AS low, close + adjustment AS close, volume, open_interest FROM audit"),
    "continuous_futures": _splice(
        "SELECT * FROM variants WHERE roll_rule = 'open_interest' AND backadjusted"),
    "continuous_futures_audit": _splice(
        "SELECT symbol, roll_rule, true AS backadjusted, trade_date, code, open + adjustment AS open, "
        "high + adjustment AS high, low + adjustment AS low, close + adjustment AS close, volume, open_interest, "
        "gap, adjustment FROM audit"),
    "roll_variants": _splice("SELECT * FROM variants"),
    "series_as_of": _splice(
        "SELECT symbol, roll_rule, backadjusted, max(trade_date) AS as_of FROM variants GROUP BY ALL"),
    "splice_diagnostics": _splice("""
        SELECT s.symbol, s.roll_rule, CAST(count(*) AS BIGINT) AS series_rows,
               CAST((SELECT count(*) FROM sched k WHERE k.symbol = s.symbol AND k.roll_rule = s.roll_rule) AS BIGINT) AS rolls,
               CAST(count(*) FILTER (WHERE s.seq <> (SELECT max(g.seq) FROM segs g WHERE g.symbol = s.symbol
                    AND g.roll_rule = s.roll_rule AND g.entry_date <= s.trade_date)) AS BIGINT) AS show_through_rows,
               coalesce((SELECT bool_or(m.rep) FROM marks m WHERE m.symbol = s.symbol AND m.roll_rule = s.roll_rule), false)
                 AS cut_by_stop_rule,
               CAST((SELECT count(*) FROM sched k WHERE k.symbol = s.symbol AND k.roll_rule = s.roll_rule)
                 - ((SELECT count(*) FROM segs g WHERE g.symbol = s.symbol AND g.roll_rule = s.roll_rule) - 1) AS BIGINT)
                 AS skipped_contracts
        FROM series s GROUP BY s.symbol, s.roll_rule"""),
    "roll_report": _splice("""
        SELECT p.symbol, p.roll_rule, p.seq, p.exit_code AS from_code, p.code AS to_code,
               lag(p.roll_date) OVER (PARTITION BY p.symbol, p.roll_rule ORDER BY p.seq) AS roll_date,
               p.entry_date, g.gap_date, g.gap
        FROM pr p LEFT JOIN gaps g ON g.symbol = p.symbol AND g.roll_rule = p.roll_rule AND g.seq = p.seq
        QUALIFY p.exit_code IS NOT NULL"""),
    "candles": _splice("""
        SELECT symbol, trade_date,
               CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN close >= open END AS is_up,
               CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END AS body_low,
               CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS body_high
        FROM report"""),
    "last_n_bars": _splice("""
        SELECT * FROM report QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 80"""),
    "index_bars": _splice("""
        SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS INTEGER) AS x,
               trade_date, close,
               (row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1) % 11 = 0 AS is_tick
        FROM (SELECT * FROM report QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 80)"""),
    "weekly_bars": _splice(_period_ctes("report", ["symbol"], "weekly", "wk") + "SELECT * FROM wk"),
    "monthly_bars": _splice(_period_ctes("report", ["symbol"], "monthly", "mo") + "SELECT * FROM mo"),
    "fill_empty_periods": _splice(
        _period_ctes("report", ["symbol"], "weekly", "wk") + _period_ctes("report", ["symbol"], "monthly", "mo")
        + "SELECT symbol, 'weekly' AS timeframe, period_end FROM wk WHERE is_empty "
          "UNION ALL SELECT symbol, 'monthly', period_end FROM mo WHERE is_empty"),
    "period_bars_all_variants": _splice(
        _period_ctes("variants", ["symbol", "roll_rule", "backadjusted"], "weekly", "wk")
        + _period_ctes("variants", ["symbol", "roll_rule", "backadjusted"], "monthly", "mo")
        + "SELECT symbol, roll_rule, backadjusted, 'weekly' AS timeframe, period_end, open, high, low, close, volume, "
          "open_interest, is_empty FROM wk UNION ALL SELECT symbol, roll_rule, backadjusted, 'monthly', period_end, "
          "open, high, low, close, volume, open_interest, is_empty FROM mo"),
    "ema": _splice(_ema_ctes("report", ["symbol"]) + "SELECT symbol, trade_date, close, ema FROM ema_out"),
    "ema_all_variants": _splice(_ema_ctes("variants", ["symbol", "roll_rule", "backadjusted"])
                                + "SELECT symbol, roll_rule, backadjusted, trade_date, close, ema FROM ema_out"),
    "latest_snapshot": _splice(_ema_ctes("report", ["symbol"]) + """
        SELECT e.symbol, i.name, e.trade_date AS as_of, r.code, e.close, e.ema
        FROM ema_out e JOIN report r ON r.symbol = e.symbol AND r.trade_date = e.trade_date
        JOIN instruments i ON i.symbol = e.symbol
        QUALIFY row_number() OVER (PARTITION BY e.symbol ORDER BY e.trade_date DESC) = 1"""),
    "chart_titles": _splice(f"""
        SELECT v.symbol, 'variant' AS style, v.roll_rule, v.backadjusted,
               sp.name || ' (' || v.symbol || ') ' || chr(10) || ' Roll: ' || v.roll_rule
                 || CASE WHEN v.backadjusted THEN ', backadjusted' ELSE '' END AS title
        FROM (SELECT DISTINCT symbol, roll_rule, backadjusted FROM variants) v JOIN ({CHAIN_SPEC_SQL}) sp USING (symbol)
        UNION ALL
        SELECT r.symbol, 'daily', 'open_interest', false,
               sp.name || ' (' || r.symbol || ')' || chr(10) || strftime(max(r.trade_date), '%m/%-d/%y') || chr(10)
                 || 'Roll: open_interest'
        FROM report r JOIN ({CHAIN_SPEC_SQL}) sp USING (symbol) GROUP BY r.symbol, sp.name"""),
}


# Vendor responses: lines, one verdict per download, and the bars of each code's newest valid one.
_HEADER = "Date,Open,High,Low,Last,Change,Settle,Volume"

DOWNLOAD_CTES = f"""
dl_lines AS (
  SELECT fetch_id, code, n, ln, raw,
         CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS line
  FROM (SELECT fetch_id, code, len(parts) AS n, unnest(parts) AS raw, unnest(range(len(parts))) AS ln
        FROM (SELECT *, string_split(body, chr(10)) AS parts FROM downloads
              WHERE http_status = 200 AND body IS NOT NULL))
),
dl_fields AS (SELECT *, string_split(line, ',') AS f, len(string_split(line, ',')) AS nf FROM dl_lines),
dl_body AS (
  SELECT fetch_id,
         bool_or(ln = 0 AND starts_with(line, '{_HEADER}') AND nf IN (8, 9)) AS header_ok,
         max(CASE WHEN ln = 0 THEN nf END) AS nf,
         bool_or(ln = n - 1 AND ln > 0 AND raw = '') AS ends_ok,
         min(CASE WHEN ln > 0 AND ln < n - 1 THEN nf END) AS min_nf,
         max(CASE WHEN ln > 0 AND ln < n - 1 THEN nf END) AS max_nf,
         coalesce(bool_and(CASE WHEN ln > 0 AND ln < n - 1 THEN
             regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(f[1] AS DATE) IS NOT NULL
             AND list_bool_and(list_transform(f[2:], lambda v: v = '' OR TRY_CAST(v AS DOUBLE) IS NOT NULL)) END), true)
           AS lines_ok
  FROM dl_fields GROUP BY fetch_id
),
verdicts AS (
  SELECT d.fetch_id, d.code, d.requested_at, d.http_status, b.nf,
         CASE WHEN d.http_status IS NULL THEN 'no_response'
              WHEN d.http_status <> 200 THEN 'http_error'
              WHEN d.body IS NULL OR NOT coalesce(b.header_ok, false) THEN 'not_csv'
              WHEN NOT coalesce(b.ends_ok, false) OR coalesce(b.min_nf, b.nf) <> b.nf OR coalesce(b.max_nf, b.nf) <> b.nf
                   OR NOT b.lines_ok THEN 'malformed' END AS reason
  FROM downloads d LEFT JOIN dl_body b ON b.fetch_id = d.fetch_id
),
chosen AS (
  SELECT code, fetch_id FROM verdicts WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY requested_at DESC, fetch_id DESC) = 1
),
incoming AS (
  SELECT l.code, CAST(l.f[1] AS DATE) AS trade_date,
         TRY_CAST(nullif(l.f[2], '') AS DOUBLE) AS open, TRY_CAST(nullif(l.f[3], '') AS DOUBLE) AS high,
         TRY_CAST(nullif(l.f[4], '') AS DOUBLE) AS low, TRY_CAST(nullif(l.f[5], '') AS DOUBLE) AS "last",
         TRY_CAST(nullif(l.f[6], '') AS DOUBLE) AS change, TRY_CAST(nullif(l.f[7], '') AS DOUBLE) AS settle,
         TRY_CAST(nullif(l.f[8], '') AS DOUBLE) AS volume,
         CASE WHEN l.nf = 9 THEN TRY_CAST(nullif(l.f[9], '') AS DOUBLE) END AS open_interest, l.fetch_id
  FROM dl_fields l JOIN chosen c ON c.fetch_id = l.fetch_id
  WHERE l.ln > 0 AND l.ln < l.n - 1
)
"""

_RAW = 'code, trade_date, open, high, low, "last", change, settle, volume, open_interest'

# The store after an update refresh: selected contracts with a valid download carry its rows only.
REFRESHED_STORE_SQL = f"""
WITH {DOWNLOAD_CTES},
cur AS ({CURRENT_BARS_SQL}),
sel AS (SELECT code FROM ({_SELECTED}) s WHERE mode = 'update'),
refreshed AS (SELECT DISTINCT code FROM incoming WHERE code IN (SELECT code FROM sel))
SELECT {_RAW} FROM cur WHERE code NOT IN (SELECT code FROM refreshed)
UNION ALL
SELECT {_RAW} FROM incoming WHERE code IN (SELECT code FROM refreshed)
"""

# The newest valid file of every code that has one, other codes as stored.
STREAMED_STORE_SQL = f"""
WITH {DOWNLOAD_CTES},
cur AS ({CURRENT_BARS_SQL})
SELECT {_RAW} FROM cur WHERE code NOT IN (SELECT code FROM incoming)
UNION ALL
SELECT {_RAW} FROM incoming
"""

FULL_LOAD_SQL = f"""
WITH {DOWNLOAD_CTES},
cur AS ({CURRENT_BARS_SQL}),
sel AS (SELECT code FROM ({_SELECTED}) s WHERE mode = 'full')
SELECT {_RAW} FROM incoming WHERE code IN (SELECT code FROM sel)
UNION ALL
SELECT {_RAW} FROM cur WHERE code IN (SELECT code FROM sel) AND code NOT IN (SELECT code FROM incoming)
"""


def _panel_ctes(source: str, key: list[str]) -> str:
    """CTE `panels`: daily, weekly and monthly rows of `source` per `key` with EMA, last 80, x, ticks, labels."""
    k = ", ".join(key)
    kt = key + ["timeframe"]
    kts = ", ".join(kt)
    return (_period_ctes(source, key, "weekly", "wk") + _period_ctes(source, key, "monthly", "mo") + f""",
tf_rows AS (
  SELECT {k}, 'daily' AS timeframe, trade_date, open, high, low, close, volume, open_interest FROM {source}
  UNION ALL SELECT {k}, 'weekly', period_end, open, high, low, close, volume, open_interest FROM wk
  UNION ALL SELECT {k}, 'monthly', period_end, open, high, low, close, volume, open_interest FROM mo
)""" + _ema_ctes("tf_rows", kt) + f""",
kept AS (
  SELECT t.*, e.ema FROM tf_rows t JOIN ema_out e USING ({kts}, trade_date)
  QUALIFY row_number() OVER (PARTITION BY {kts} ORDER BY trade_date DESC) <= 80
),
panels AS (
  SELECT {kts}, CAST(row_number() OVER (PARTITION BY {kts} ORDER BY trade_date) - 1 AS INTEGER) AS x,
         trade_date, open, high, low, close, volume, open_interest, ema,
         CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN close >= open END AS is_up,
         CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END AS body_low,
         CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS body_high,
         (row_number() OVER (PARTITION BY {kts} ORDER BY trade_date) - 1) % 11 = 0 AS is_tick,
         CASE timeframe WHEN 'daily' THEN strftime(trade_date, '%b %-d')
                        WHEN 'weekly' THEN strftime(trade_date, '%b %y''')
                        ELSE strftime(trade_date, '%b %Y') END AS label
  FROM kept
)
""")


_PANEL_COLS = ("timeframe, x, trade_date, open, high, low, close, volume, open_interest, ema, is_up, body_low, "
               "body_high, is_tick, label")

_PACKAGE_SELECT = f"""
SELECT p.symbol, i.ordinal AS page,
       sp.name || ' (' || p.symbol || ')' || chr(10) || strftime(a.as_of, '%m/%-d/%y') || chr(10)
         || 'Roll: open_interest' AS title, {", ".join("p." + c.strip() for c in _PANEL_COLS.split(","))}
FROM panels p JOIN instruments i ON i.symbol = p.symbol
JOIN ({CHAIN_SPEC_SQL}) sp ON sp.symbol = p.symbol
JOIN (SELECT symbol, max(trade_date) AS as_of FROM report GROUP BY symbol) a ON a.symbol = p.symbol
"""

CHART_PACKAGE_SQL = _splice(_panel_ctes("report", ["symbol"]) + _PACKAGE_SELECT)


def _with_run_date(sql_select: str) -> str:
    return f"SELECT DATE '{AS_OF}' AS run_date, * FROM ({sql_select})"


_STORED_BARS = f"""
SELECT substr(code, 1, length(code) - 5) AS symbol, code, substr(code, length(code) - 4, 1) AS month_code,
       CAST(right(code, 4) AS INTEGER) AS year, trade_date,
       {_nan('open')} AS open, {_nan('high')} AS high, {_nan('low')} AS low,
       coalesce({_nan('"last"')}, {_nan('settle')}) AS close,
       {_nan('volume')} AS volume, {_nan('open_interest')} AS open_interest
FROM ({{store}}) st
WHERE {_SHAPE.format(c='code')}
"""

ORACLE_SQL.update({
    "read_contract_bars": f"WITH {DOWNLOAD_CTES} SELECT * FROM incoming",
    "stream_download_ingest": f"WITH {DOWNLOAD_CTES} SELECT * FROM incoming",
    "quarantine_downloads": f"WITH {DOWNLOAD_CTES} SELECT fetch_id, code, http_status, reason FROM verdicts "
                            "WHERE reason IS NOT NULL",
    "resume_refresh": f"""
        WITH {DOWNLOAD_CTES}
        SELECT s.symbol, s.code, CAST(count(d.fetch_id) AS BIGINT) AS attempts,
               arg_max(d.http_status, (d.requested_at, d.fetch_id)) AS last_status
        FROM ({_SELECTED}) s LEFT JOIN downloads d ON d.code = s.code
        WHERE s.mode = 'update' AND s.code NOT IN (SELECT code FROM verdicts WHERE reason IS NULL)
        GROUP BY s.symbol, s.code""",
    "update_load": REFRESHED_STORE_SQL,
    "full_history_load": FULL_LOAD_SQL,
    "chart_panels": _splice(_panel_ctes("report", ["symbol"]) + f"SELECT symbol, {_PANEL_COLS} FROM panels"),
    "chart_package": CHART_PACKAGE_SQL,
    "combined_report": _splice(_panel_ctes("report", ["symbol"]) + _with_run_date(_PACKAGE_SELECT)),
    "daily_email_update": _splice(_panel_ctes("report", ["symbol"]) + _with_run_date(_PACKAGE_SELECT),
                                  bars=_STORED_BARS.replace("{store}", REFRESHED_STORE_SQL)),
})

# Load history per stored contract.
STORE_LOADS_SQL = """
WITH per_row AS (SELECT code, loaded_at, trade_date, count(*) AS copies FROM daily_bars GROUP BY ALL),
per_code AS (SELECT code, count(DISTINCT loaded_at) AS loads, max(loaded_at) AS latest_load FROM per_row GROUP BY code),
per_date AS (SELECT code, trade_date, max(loaded_at) AS last_seen, sum(copies - 1) AS repeats FROM per_row GROUP BY ALL)
SELECT c.code, CAST(c.loads AS BIGINT) AS loads, c.latest_load,
       CAST(count(*) FILTER (WHERE d.last_seen = c.latest_load) AS BIGINT) AS current_rows,
       CAST(count(*) FILTER (WHERE d.last_seen < c.latest_load) AS BIGINT) AS dropped_dates,
       CAST(sum(d.repeats) AS BIGINT) AS repeated_rows
FROM per_code c JOIN per_date d ON d.code = c.code
GROUP BY c.code, c.loads, c.latest_load
"""

ORACLE_SQL["store_loads"] = STORE_LOADS_SQL

# The contract each series is on at its last date.
ORACLE_SQL["front_contracts"] = _splice("""
SELECT l.symbol, l.roll_rule, l.as_of, l.code, g.entry_date,
       CAST((SELECT count(*) FROM series s WHERE s.symbol = l.symbol AND s.roll_rule = l.roll_rule
             AND s.seq = l.seq) AS BIGINT) AS front_rows
FROM (SELECT symbol, roll_rule, trade_date AS as_of, code, seq FROM series
      QUALIFY row_number() OVER (PARTITION BY symbol, roll_rule ORDER BY trade_date DESC) = 1) l
JOIN segs g ON g.symbol = l.symbol AND g.roll_rule = l.roll_rule AND g.seq = l.seq""")

# The side of its EMA that each close is on, and the run of equal sides that ends at the last bar.
ORACLE_SQL["trend_summary"] = _splice(_panel_ctes("report", ["symbol"]) + """,
sides AS (
  SELECT symbol, timeframe, trade_date, close, ema,
         CASE WHEN abs(close - ema) <= 1e-9 * abs(ema) THEN 'flat' WHEN close > ema THEN 'up' ELSE 'down' END AS trend
  FROM ema_out WHERE close IS NOT NULL AND ema IS NOT NULL
),
newest AS (
  SELECT * FROM sides QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY trade_date DESC) = 1
),
run AS (
  SELECT n.symbol, n.timeframe, min(s.trade_date) AS since, count(*) AS bars
  FROM newest n JOIN sides s ON s.symbol = n.symbol AND s.timeframe = n.timeframe
  WHERE s.trade_date > coalesce((SELECT max(o.trade_date) FROM sides o WHERE o.symbol = n.symbol
                                 AND o.timeframe = n.timeframe AND o.trend <> n.trend), DATE '1900-01-01')
  GROUP BY ALL
)
SELECT n.symbol, n.timeframe, i.name, n.trade_date AS as_of, n.close, n.ema, n.trend, r.since, r.bars
FROM newest n JOIN run r ON r.symbol = n.symbol AND r.timeframe = n.timeframe JOIN instruments i ON i.symbol = n.symbol""")

# Open interest of both contracts after each roll that a crossover set.
ORACLE_SQL["roll_stability"] = _splice("""
SELECT s.symbol, s.seq, s.from_code, s.to_code, s.roll_date, count(n.code) AS later_days,
       count(n.code) FILTER (WHERE n.open_interest <= f.open_interest) AS reversed_days,
       arg_min(n.open_interest > f.open_interest, n.trade_date) AS held,
       CAST(l.last_date - s.roll_date AS INTEGER) AS days_early
FROM sched s JOIN oi_rec o ON o.symbol = s.symbol AND o.seq = s.seq AND o.from_crossover
JOIN life l ON l.code = s.from_code
LEFT JOIN b f ON f.code = s.from_code AND f.trade_date > s.roll_date AND f.open_interest IS NOT NULL
LEFT JOIN b n ON n.code = s.to_code AND n.trade_date = f.trade_date AND n.open_interest IS NOT NULL
WHERE s.roll_rule = 'open_interest'
GROUP BY s.symbol, s.seq, s.from_code, s.to_code, s.roll_date, l.last_date""")

# The next roll: the usual lead before the delivery month, or at once after a crossover on the last day.
_MONTH_START = "make_date(CAST(right({c}, 4) AS INTEGER), strpos('FGHJKMNQUVXZ', substr({c}, length({c}) - 4, 1)), 1)"
ORACLE_SQL["roll_calendar"] = _splice(f""",
leads AS (
  SELECT symbol, roll_rule, lead, row_number() OVER w AS nth, count(*) OVER (PARTITION BY symbol, roll_rule) AS n
  FROM (SELECT *, {_MONTH_START.format(c='from_code')} - roll_date AS lead FROM sched)
  WINDOW w AS (PARTITION BY symbol, roll_rule ORDER BY lead)
),
front AS (
  SELECT g.symbol, g.roll_rule, g.code, c.next_code, c.last_date, b.open_interest,
         CAST(l.lead AS INTEGER) AS lead_days, (SELECT max(a.last_date) FROM cc a WHERE a.symbol = g.symbol) AS today
  FROM (SELECT * FROM segs QUALIFY row_number() OVER (PARTITION BY symbol, roll_rule ORDER BY seq DESC) = 1) g
  JOIN cc c ON c.code = g.code JOIN b ON b.code = g.code AND b.trade_date = c.last_date
  LEFT JOIN leads l ON l.symbol = g.symbol AND l.roll_rule = g.roll_rule AND l.nth = (l.n + 1) // 2
),
due AS (
  SELECT *, roll_rule = 'open_interest' AND EXISTS (
    SELECT 1 FROM xo WHERE xo.code = front.code AND xo.trade_date = front.today) AS pending FROM front
)
SELECT symbol, roll_rule, code AS front_code, next_code, last_date, open_interest, lead_days, pending,
       CASE WHEN pending THEN today WHEN next_code IS NOT NULL AND lead_days IS NOT NULL
            THEN greatest({_MONTH_START.format(c='code')} - lead_days, today + 1) END AS expected_roll
FROM due""")

# Prices at fixed distances to delivery: the contracts on each side, each found by a ranked join.
ORACLE_SQL["constant_maturity"] = f"""
WITH c AS (
  SELECT b.symbol, trade_date, code, close, {_MONTH_START.format(c='code')} - trade_date AS away
  FROM ({NORMALIZE_BARS_SQL}) b JOIN instruments i ON i.symbol = b.symbol WHERE close IS NOT NULL
),
n AS (SELECT * FROM c, (VALUES (30), (90), (180), (360)) d(days_out) WHERE away <= days_out
      QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, days_out ORDER BY away DESC) = 1),
f AS (SELECT * FROM c, (VALUES (30), (90), (180), (360)) d(days_out) WHERE away >= days_out
      QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, days_out ORDER BY away) = 1)
SELECT n.symbol, n.trade_date, CAST(n.days_out AS INTEGER) AS days_out, n.code AS near_code, f.code AS far_code,
       CASE WHEN n.code = f.code THEN n.close
            ELSE (n.close * (f.away - n.days_out) + f.close * (n.days_out - n.away)) / (f.away - n.away) END AS close
FROM n JOIN f ON f.symbol = n.symbol AND f.trade_date = n.trade_date AND f.days_out = n.days_out"""

# Earnings of each bar's side until the next bar, and the running total's falls from its peaks.
ORACLE_SQL["trend_backtest"] = _splice("""
, adjusted AS (SELECT * FROM variants WHERE backadjusted)""" + _panel_ctes("adjusted", ["symbol", "roll_rule"]) + """,
sides AS (
  SELECT symbol, roll_rule, timeframe, trade_date, close,
         CASE WHEN abs(close - ema) <= 1e-9 * abs(ema) THEN 0 WHEN close > ema THEN 1 ELSE -1 END AS side
  FROM ema_out WHERE close IS NOT NULL AND ema IS NOT NULL
),
moves AS (
  SELECT *, lag(side) OVER w AS held, coalesce(lag(side) OVER w * (close - lag(close) OVER w), 0) AS earned FROM sides
  WINDOW w AS (PARTITION BY symbol, roll_rule, timeframe ORDER BY trade_date)
),
totals AS (
  SELECT *, sum(earned) OVER (PARTITION BY symbol, roll_rule, timeframe ORDER BY trade_date) AS total FROM moves
),
falls AS (
  SELECT *, greatest(0, max(total) OVER (PARTITION BY symbol, roll_rule, timeframe ORDER BY trade_date)) - total AS fall
  FROM totals
)
SELECT symbol, roll_rule, timeframe, count(*) AS bars, count(*) FILTER (WHERE side <> held) AS turns,
       round(sum(earned), 6) AS points, round(max(fall), 6) AS drawdown
FROM falls GROUP BY symbol, roll_rule, timeframe""")

ORACLE_SQL["market_correlations"] = _splice("""
, closes AS (
  SELECT symbol, trade_date, close + adjustment - lag(close + adjustment) OVER w AS change, lag(close) OVER w AS base
  FROM audit WHERE roll_rule = 'open_interest' AND close IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
returns AS (SELECT symbol, trade_date, round(change / base, 9) AS x FROM closes WHERE base > 0)
SELECT a.symbol, b.symbol AS other_symbol, count(*) AS days,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM returns a JOIN returns b ON b.trade_date = a.trade_date AND a.symbol < b.symbol GROUP BY a.symbol, b.symbol""")

# Expected sessions of each contract against its bars; runs of missing ones share a difference of two numberings.
ORACLE_SQL["store_gaps"] = f"""
WITH b AS (
  SELECT n.code, n.trade_date, coalesce('=' || i.exchange, '') AS market
  FROM ({NORMALIZE_BARS_SQL}) n JOIN instruments i ON i.symbol = n.symbol
),
life AS (SELECT code, market, min(trade_date) AS first, max(trade_date) AS last FROM b GROUP BY ALL),
traded AS (SELECT market, trade_date, count(*) AS n FROM b GROUP BY ALL),
session AS (
  SELECT t.market, t.trade_date, row_number() OVER (PARTITION BY t.market ORDER BY t.trade_date) AS nth
  FROM traded t
  WHERE 2 * n >= (SELECT count(*) FROM life l WHERE l.market = t.market AND t.trade_date BETWEEN l.first AND l.last)
),
wanted AS (
  SELECT s.code, coalesce('=' || i.exchange, '') AS market, coalesce(c.from_date, l.first) AS since, c.to_date,
         l.code IS NOT NULL AS stored, c.to_date >= DATE '{AS_OF}' - 91 AS in_update
  FROM ({_SELECTED}) s JOIN contract_catalog c ON c.code = s.code JOIN instruments i ON i.symbol = s.symbol
  LEFT JOIN life l ON l.code = s.code WHERE s.mode = 'full'
),
missing AS (
  SELECT w.*, s.trade_date, s.nth - row_number() OVER (PARTITION BY w.code ORDER BY s.nth) AS run
  FROM wanted w JOIN session s ON s.market = w.market AND s.trade_date BETWEEN w.since AND w.to_date
  ANTI JOIN b ON b.code = w.code AND b.trade_date = s.trade_date
)
SELECT code, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*) AS sessions, stored, in_update
FROM missing GROUP BY code, run, stored, in_update"""
