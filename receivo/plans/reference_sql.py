"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads views named like the input tables (payers, slips,
candidates, industry_names, macro_payloads) and is an independent statement
of a job's result, used by the tests to check the Spark plans. Shared
building blocks are common table expressions below.
"""

_REGISTRY = "reg AS (SELECT DISTINCT ON (payer_id) * FROM payers)"

_ISO = r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def _iso(c: str) -> str:
    return _ISO.format(c=c)


_CAP = "cap AS (SELECT greatest(coalesce(quantile_cont(avg_delay_days, 0.99), 1e0), 1e0) AS cap FROM reg)"

_SCORE = """scored AS (
  SELECT reg.*, CAST(round_even(1000e0 * (
      0.40e0 * least(greatest(coalesce(payer_liquidity_1m, 0e0), 0e0), 1e0)
    + 0.25e0 * least(greatest(coalesce(materiality_score, 0e0) / 1000e0, 0e0), 1e0)
    + 0.15e0 * least(greatest(coalesce(quantity_score, 0e0) / 1000e0, 0e0), 1e0)
    + 0.12e0 * (1e0 - least(greatest(coalesce(avg_delay_days, cap) / cap, 0e0), 1e0))
    + 0.08e0 * (1e0 - least(greatest(coalesce(late_6_15d_share, 0e0), 0e0), 1e0))), 0) AS INTEGER) AS score
  FROM reg, cap),
rated AS (
  SELECT *, CASE WHEN score >= 850 THEN 'A' WHEN score >= 700 THEN 'B' WHEN score >= 500 THEN 'C'
                 WHEN score >= 300 THEN 'D' ELSE 'E' END AS rating
  FROM scored)"""

_MARKS = f"""s AS (SELECT *, {_iso('due_date')} AS due_day FROM slips),
rep_ids AS (SELECT slip_id FROM s WHERE slip_id IS NOT NULL GROUP BY slip_id HAVING count(*) > 1),
rep_content AS (
  SELECT payer_id, issuer_id, face_value, due_day FROM s
  WHERE slip_id IS NOT NULL AND payer_id IS NOT NULL AND issuer_id IS NOT NULL
    AND face_value IS NOT NULL AND due_day IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1),
marked AS (
  SELECT s.*,
    CASE WHEN EXISTS (SELECT 1 FROM rep_ids r WHERE r.slip_id = s.slip_id) THEN 1 ELSE 0 END AS dup_id,
    CASE WHEN EXISTS (SELECT 1 FROM rep_content c WHERE c.payer_id = s.payer_id AND c.issuer_id = s.issuer_id
                      AND c.face_value = s.face_value AND c.due_day = s.due_day) THEN 1 ELSE 0 END AS dup_content
  FROM s),
marked2 AS (SELECT *, greatest(dup_id, dup_content) AS dup_any FROM marked)"""

_FLAGS = f"""flags AS (
  SELECT *,
    date_diff('day', {_iso('due_date')}, {_iso('paid_date')}) AS delay_days,
    CASE WHEN date_diff('day', {_iso('due_date')}, {_iso('paid_date')}) > 0 THEN 1 ELSE 0 END AS late,
    CASE WHEN {_iso('paid_date')} IS NULL THEN 1 ELSE 0 END AS unpaid,
    CASE WHEN contains(lower(settlement_type), 'protesto') THEN 1 ELSE 0 END AS protested,
    CASE WHEN contains(lower(settlement_type), 'cedente') THEN 1 ELSE 0 END AS issuer_requested,
    CASE WHEN coalesce(settled_value, 0) = 0 AND NOT coalesce(settlement_type IN (
        '5 - Baixa integral por solicitacao do cedente',
        '8 - Baixa integral por solicitacao da instituicao destinataria'), false) THEN 1 ELSE 0 END AS defaulted
  FROM marked2)"""

_ACTIVITY = """act AS (
  SELECT payer_id, count(*) AS n_rows, count(slip_id) AS n_slips,
    coalesce(sum(face_value), 0e0) AS face_total, coalesce(sum(settled_value), 0e0) AS settled_total,
    avg(delay_days) AS avg_delay, max(delay_days) AS max_delay,
    avg(late) AS late_rate, avg(unpaid) AS unpaid_rate, avg(protested) AS protest_rate,
    avg(issuer_requested) AS issuer_request_rate, count(DISTINCT doc_type) AS n_doc_types,
    sum(dup_id) AS n_dup_id, sum(dup_content) AS n_dup_content, sum(dup_any) AS n_dup_any,
    count(DISTINCT issuer_id) AS n_issuers, sum(defaulted) AS n_defaults
  FROM flags WHERE payer_id IS NOT NULL GROUP BY payer_id),
prof AS (
  SELECT *, CASE WHEN n_slips = 0 THEN 0e0 ELSE n_dup_any / n_slips END AS dup_share FROM act),
prof2 AS (
  SELECT *, CASE WHEN dup_share >= 0.05 OR n_issuers >= 10 THEN 1 ELSE 0 END AS fraud_flag,
    CASE WHEN dup_share >= 0.05 AND n_issuers >= 10 THEN 'both' WHEN dup_share >= 0.05 THEN 'duplicates'
         WHEN n_issuers >= 10 THEN 'many_issuers' ELSE '' END AS reason,
    CASE WHEN face_total = 0 THEN CASE WHEN settled_total > 0 THEN 1e0 END
         ELSE least(greatest(settled_total / face_total, 0e0), 1e0) END AS recovery
  FROM prof)"""

_SCORED_PAYERS = """sp AS (
  SELECT r.payer_id, r.state, r.industry_code,
    CASE WHEN p.payer_id IS NULL THEN 1 ELSE 0 END AS no_history,
    p.n_slips, p.n_issuers, p.dup_share, p.fraud_flag,
    CASE WHEN coalesce(p.n_defaults, 0) = 0 THEN 1 ELSE 0 END AS target,
    r.score, r.rating, r.materiality_trend
  FROM rated r LEFT JOIN prof2 p USING (payer_id))"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_ALL = (_REGISTRY, _CAP, _SCORE, _MARKS, _FLAGS, _ACTIVITY, _SCORED_PAYERS)

REFERENCE_SQL = {
    "credit_score": _with(_REGISTRY, _CAP, _SCORE) + "SELECT payer_id, score, rating FROM rated",
    "scored_payers": _with(*_ALL)
    + "SELECT payer_id, state, industry_code, no_history, n_slips, n_issuers, dup_share, fraud_flag, target, score, rating FROM sp",
    "duplicate_marks": _with(_MARKS)
    + "SELECT slip_id, payer_id, issuer_id, face_value, due_date, dup_id, dup_content, dup_any FROM marked2",
    "payer_duplicate_profile": _with(_MARKS, _FLAGS, _ACTIVITY)
    + "SELECT payer_id, n_slips, n_dup_id, n_dup_content, n_dup_any, n_issuers, dup_share, fraud_flag, reason FROM prof2",
    "payer_features": _with(_MARKS, _FLAGS, _ACTIVITY)
    + """SELECT payer_id, n_slips, face_total, settled_total, avg_delay, max_delay, late_rate, unpaid_rate,
  protest_rate, issuer_request_rate, n_doc_types, recovery FROM prof2""",
    "fraud_stats": _with(_MARKS, _FLAGS, _ACTIVITY)
    + """SELECT (SELECT count(*) FROM marked2) AS n_rows,
  (SELECT coalesce(sum(dup_id), 0) FROM marked2) AS n_dup_id,
  (SELECT coalesce(sum(dup_content), 0) FROM marked2) AS n_dup_content,
  (SELECT coalesce(sum(dup_any), 0) FROM marked2) AS n_dup_any,
  (SELECT coalesce(round_even(100e0 * sum(dup_any) / count(*), 2), 0e0) FROM marked2) AS dup_pct,
  (SELECT coalesce(sum(fraud_flag), 0) FROM prof2) AS n_suspects,
  (SELECT count(*) FROM prof2) AS n_payers,
  (SELECT count(DISTINCT issuer_id) FROM marked2 WHERE dup_any = 1) AS n_issuers_involved,
  0.05e0 AS share_threshold, 10 AS issuer_threshold""",
    "payer_label": _with(*_ALL) + "SELECT r.payer_id, coalesce(p.n_defaults, 0) AS n_defaults, "
    "CASE WHEN coalesce(p.n_defaults, 0) = 0 THEN 1 ELSE 0 END AS target FROM reg r LEFT JOIN prof2 p USING (payer_id)",
    "slip_default_flag": """SELECT slip_id, payer_id, settlement_type,
  CASE WHEN coalesce(settled_value, 0) = 0 AND NOT coalesce(settlement_type IN (
      '5 - Baixa integral por solicitacao do cedente',
      '8 - Baixa integral por solicitacao da instituicao destinataria'), false) THEN 1 ELSE 0 END AS defaulted
FROM slips""",
    "slip_enrich": f"""SELECT slip_id, payer_id, {_iso('issue_date')} AS issue_date, {_iso('due_date')} AS due_date,
  {_iso('paid_date')} AS paid_date,
  date_diff('day', {_iso('due_date')}, {_iso('paid_date')}) AS delay_days,
  CASE WHEN date_diff('day', {_iso('due_date')}, {_iso('paid_date')}) > 0 THEN 1 ELSE 0 END AS late,
  CASE WHEN {_iso('paid_date')} IS NULL THEN 1 ELSE 0 END AS unpaid,
  CASE WHEN contains(lower(settlement_type), 'protesto') THEN 1 ELSE 0 END AS protested,
  CASE WHEN contains(lower(settlement_type), 'cedente') THEN 1 ELSE 0 END AS issuer_requested
FROM slips""",
    "monthly_volume": f"""SELECT strftime({_iso('issue_date')}, '%Y-%m') AS month, count(*) AS n_slips
FROM slips GROUP BY 1 ORDER BY 1 NULLS LAST""",
    "settlement_mix": """SELECT settlement_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM slips WHERE settlement_type IS NOT NULL GROUP BY 1""",
    "portfolio_intake": """SELECT count(*) AS n_rows, count(DISTINCT payer_id) AS n_payers,
  coalesce(sum(face_value), 0e0) AS total_value FROM candidates""",
    "new_payer_slips": """SELECT * FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM payers p WHERE p.payer_id = c.payer_id)""",
    "top_states": _with(_REGISTRY)
    + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS rank, state, count(*) AS n_payers
FROM reg WHERE state IS NOT NULL GROUP BY state ORDER BY rank LIMIT 15""",
    "score_by_state": _with(_REGISTRY, _CAP, _SCORE)
    + "SELECT state, count(*) AS n_payers, avg(score) AS mean_score FROM rated WHERE state IS NOT NULL GROUP BY state",
    "delay_p75": _with(_REGISTRY)
    + "SELECT quantile_cont(avg_delay_days, 0.75) AS p75, count(avg_delay_days) AS n_values FROM reg",
    "industry_classify": _with(_REGISTRY)
    + r"""SELECT payer_id, industry_code, cls AS industry_class,
  CASE WHEN d BETWEEN 1 AND 3 THEN 'agriculture' WHEN d BETWEEN 5 AND 33 THEN 'industry'
       WHEN d BETWEEN 41 AND 43 THEN 'construction' WHEN d BETWEEN 45 AND 47 THEN 'commerce'
       WHEN d BETWEEN 49 AND 53 THEN 'transport' WHEN d BETWEEN 55 AND 56 THEN 'hospitality'
       WHEN d BETWEEN 58 AND 63 THEN 'it' WHEN d BETWEEN 64 AND 66 THEN 'finance'
       WHEN d = 85 THEN 'education' WHEN d BETWEEN 86 AND 88 THEN 'health' ELSE 'services' END AS sector
FROM (
  SELECT *, TRY_CAST(substr(cls, 1, 2) AS INTEGER) AS d FROM (
    SELECT *, CASE WHEN regexp_full_match(c7, '[0-9]{7}')
                   THEN substr(c7, 1, 2) || '.' || substr(c7, 3, 2) || '-' || substr(c7, 5, 1) END AS cls
    FROM (SELECT *, CASE WHEN regexp_full_match(c0, '[0-9]{6}') THEN '0' || c0 ELSE c0 END AS c7
          FROM (SELECT *, regexp_replace(industry_code, '\.0$', '') AS c0 FROM reg))))""",
    "rating_default_rates": _with(*_ALL)
    + """SELECT rating, count(*) AS n_payers, count(*) FILTER (WHERE target = 0) AS n_bad,
  count(*) FILTER (WHERE target = 0) / count(*) AS bad_share, avg(score) AS mean_score
FROM sp WHERE no_history = 0 GROUP BY rating""",
    "label_mix": _with(*_ALL)
    + """SELECT CASE WHEN target = 1 THEN 'good' ELSE 'bad' END AS label, count(*) AS n,
  count(*) / sum(count(*)) OVER () AS share FROM sp GROUP BY target""",
    "known_payers": _with(*_ALL)
    + """, cp AS (SELECT payer_id, coalesce(sum(face_value), 0e0) AS exposure FROM candidates
         WHERE payer_id IS NOT NULL GROUP BY payer_id)
SELECT sp.payer_id, state, industry_code, score, rating, no_history, fraud_flag, exposure
FROM sp JOIN cp USING (payer_id)""",
    "portfolio_coverage": _with(*_ALL)
    + """, cp AS (SELECT payer_id, coalesce(sum(face_value), 0e0) AS value FROM candidates GROUP BY payer_id),
j AS (SELECT cp.*, h.rating, h.payer_id IS NOT NULL AS hist FROM cp
      LEFT JOIN (SELECT payer_id, rating FROM sp WHERE no_history = 0) h USING (payer_id)),
a AS (SELECT count(*) AS total_payers, count(*) FILTER (WHERE hist) AS with_history,
        count(*) FILTER (WHERE hist AND rating IN ('A', 'B')) AS n_ab,
        count(*) FILTER (WHERE hist AND rating = 'C') AS n_c,
        count(*) FILTER (WHERE hist AND rating IN ('D', 'E')) AS n_de,
        coalesce(sum(value), 0e0) AS total_value,
        coalesce(sum(value) FILTER (WHERE NOT hist), 0e0) AS value_without_history FROM j)
SELECT total_payers, with_history, total_payers - with_history AS without_history,
  coalesce(round_even(100e0 * with_history / total_payers, 1), 0e0) AS pct_with,
  coalesce(round_even(100e0 * (total_payers - with_history) / total_payers, 1), 0e0) AS pct_without,
  n_ab, n_c, n_de, round_even(total_value, 2) AS total_value,
  round_even(value_without_history, 2) AS value_without_history FROM a""",
    "divergence_flag": _with(*_ALL)
    + """, pr AS (SELECT payer_id, score, coalesce(round_even(materiality_trend / 10e0, 1), 0e0) AS probability FROM sp)
SELECT payer_id, score, probability,
  CASE WHEN score >= 800 AND probability < 30 THEN 1 ELSE 0 END AS high_score_low_prob,
  CASE WHEN score < 300 AND probability >= 70 THEN 1 ELSE 0 END AS low_score_high_prob,
  CASE WHEN (score >= 800 AND probability < 30) OR (score < 300 AND probability >= 70) THEN 1 ELSE 0 END AS divergence
FROM pr""",
    "confusion_matrix": _with(*_ALL)
    + """, pr AS (SELECT target AS actual, CASE WHEN materiality_trend / 10e0 >= 50 THEN 1 ELSE 0 END AS predicted
           FROM sp WHERE materiality_trend IS NOT NULL),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT c.actual, c.predicted, count(pr.actual) AS n FROM cells c
LEFT JOIN pr ON pr.actual = c.actual AND pr.predicted = c.predicted GROUP BY ALL""",
    "roc_auc": _with(*_ALL)
    + """, pr AS (SELECT target, materiality_trend / 10e0 AS p FROM sp WHERE materiality_trend IS NOT NULL),
pairs AS (SELECT sum(CASE WHEN a.p > b.p THEN 1e0 WHEN a.p = b.p THEN 0.5e0 ELSE 0e0 END) AS wins
          FROM pr a JOIN pr b ON a.target = 1 AND b.target = 0)
SELECT (SELECT count(*) FROM pr WHERE target = 1) AS n_pos, (SELECT count(*) FROM pr WHERE target = 0) AS n_neg,
  wins / ((SELECT count(*) FROM pr WHERE target = 1) * (SELECT count(*) FROM pr WHERE target = 0)) AS auc
FROM pairs""",
    "filter_options": _with(_REGISTRY)
    + """SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY encode(value)) AS INTEGER) AS position, value FROM (
  SELECT DISTINCT 'state' AS field, state AS value FROM reg WHERE state IS NOT NULL
  UNION SELECT DISTINCT 'industry_code', industry_code FROM reg WHERE industry_code IS NOT NULL)""",
}

_NUM = r"regexp_full_match({t}, '-?[0-9]+(\.[0-9]+)?')"

_MACRO = r"""landed_r AS (SELECT DISTINCT series_id, fetched_at, body FROM macro_payloads WHERE service = 'rates'),
arr AS (SELECT series_id, fetched_at, body::JSON AS j FROM landed_r
        WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
els AS (SELECT series_id, fetched_at, unnest(range(json_array_length(j)::BIGINT)) AS pos, j FROM arr),
raw_pts AS (SELECT series_id, fetched_at, CAST(pos AS INTEGER) AS pos,
              json_extract_string(j, '$[' || pos || '].data') AS d,
              trim(replace(json_extract_string(j, '$[' || pos || '].valor'), ',', '.')) AS v FROM els),
flat AS (SELECT series_id, fetched_at, pos,
           CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y')::DATE END AS obs_date,
           CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN v::DOUBLE END AS value FROM raw_pts),
flat_ok AS (SELECT * FROM flat WHERE obs_date IS NOT NULL AND value IS NOT NULL),
landed_s AS (SELECT DISTINCT series_id, fetched_at, body FROM macro_payloads WHERE service = 'stats'),
ser AS (SELECT series_id, fetched_at, json_extract(body::JSON, '$[0].resultados[0].series[0].serie') AS s
        FROM landed_s WHERE json_valid(body)),
kv AS (SELECT series_id, fetched_at, unnest(json_keys(s)) AS period, s FROM ser WHERE json_type(s) = 'OBJECT'),
kv2 AS (SELECT series_id, fetched_at, period, trim(json_extract_string(s, '$."' || period || '"')) AS t FROM kv),
nested_ok AS (SELECT series_id, fetched_at, period, t::DOUBLE AS value FROM kv2
              WHERE regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?')),
pts AS (SELECT series_id, strftime(obs_date, '%Y-%m-%d') AS period, obs_date, value, fetched_at, pos FROM flat_ok
        UNION ALL SELECT series_id, period, NULL::DATE, value, fetched_at, 0 FROM nested_ok),
merged AS (SELECT series_id, period, obs_date, value, fetched_at FROM pts
           QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY fetched_at DESC, pos DESC) = 1),
latest AS (SELECT series_id, max(period) AS last_period, arg_max(value, period) AS last_value FROM merged GROUP BY series_id),
defaults AS (SELECT * FROM (VALUES ('default_pj_total', 3.6e0), ('default_pj_industry', 2.8e0),
    ('default_pj_commerce', 3.9e0), ('default_pj_services', 4.1e0), ('default_pj_agro', 1.9e0),
    ('policy_rate', 10.75e0), ('fx_brl_usd', 5.10e0), ('inflation_12m', 4.62e0), ('credit_granted_pj', 280000e0),
    ('spread_pj', 15.8e0), ('gdp_annual', 2.9e0), ('gdp_quarterly', 0.8e0), ('retail_growth', 1.2e0),
    ('services_growth', 2.1e0)) t(indicator, default_value)),
snapshot AS (SELECT d.indicator, coalesce(l.last_value, d.default_value) AS value,
               CASE WHEN l.series_id IS NOT NULL THEN 'data' ELSE 'default' END AS source
             FROM defaults d LEFT JOIN latest l ON l.series_id = d.indicator),
last20 AS (SELECT series_id, obs_date, value,
             count(*) OVER (PARTITION BY series_id) - row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS idx
           FROM (SELECT * FROM merged WHERE obs_date IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) <= 20)),
lens AS (SELECT series_id, count(*) AS c FROM last20
         WHERE series_id IN ('default_pj_total', 'policy_rate', 'inflation_12m') GROUP BY series_id),
npts AS (SELECT CASE WHEN count(*) = 3 THEN min(c) ELSE 0 END AS n FROM lens),
hist AS (SELECT a.idx,
           0.5e0 * least(greatest(100e0 - 10e0 * a.value, 0e0), 100e0)
         + 0.3e0 * least(greatest(100e0 - 100e0 * (b.value - 2e0) / 13e0, 0e0), 100e0)
         + 0.2e0 * least(greatest(100e0 - 100e0 * c.value / 12e0, 0e0), 100e0) AS score
         FROM last20 a JOIN last20 b ON a.idx = b.idx AND b.series_id = 'policy_rate'
         JOIN last20 c ON a.idx = c.idx AND c.series_id = 'inflation_12m'
         WHERE a.series_id = 'default_pj_total' AND a.idx < (SELECT n FROM npts)),
thresholds AS (SELECT CAST(n AS INTEGER) AS n_points,
                 CASE WHEN n >= 8 THEN (SELECT quantile_cont(score, 0.25) FROM hist) ELSE 45e0 END AS p25,
                 CASE WHEN n >= 8 THEN (SELECT quantile_cont(score, 0.75) FROM hist) ELSE 65e0 END AS p75 FROM npts),
sectors AS (SELECT * FROM (VALUES ('agriculture', 'default_pj_agro'), ('industry', 'default_pj_industry'),
    ('construction', 'default_pj_total'), ('commerce', 'default_pj_commerce'), ('transport', 'default_pj_total'),
    ('hospitality', 'default_pj_total'), ('it', 'default_pj_total'), ('finance', 'default_pj_total'),
    ('education', 'default_pj_total'), ('health', 'default_pj_total'), ('services', 'default_pj_services')) t(sector, indicator)),
sec AS (SELECT s.sector, d.value AS default_rate,
          (SELECT value FROM snapshot WHERE indicator = 'policy_rate') AS policy_rate,
          (SELECT value FROM snapshot WHERE indicator = 'inflation_12m') AS inflation
        FROM sectors s LEFT JOIN snapshot d ON d.indicator = s.indicator),
sec2 AS (SELECT *, 0.5e0 * least(greatest(100e0 - 10e0 * default_rate, 0e0), 100e0)
                 + 0.3e0 * least(greatest(100e0 - 100e0 * (policy_rate - 2e0) / 13e0, 0e0), 100e0)
                 + 0.2e0 * least(greatest(100e0 - 100e0 * inflation / 12e0, 0e0), 100e0) AS s FROM sec, thresholds),
sector_scores AS (SELECT sector, round_even(default_rate, 2) AS default_rate, round_even(policy_rate, 2) AS policy_rate,
    round_even(inflation, 2) AS inflation, round_even(s, 1) AS macro_score,
    CASE WHEN s >= p75 THEN 'favourable' WHEN s >= p25 THEN 'neutral' WHEN s >= 0.7e0 * p25 THEN 'attention'
         ELSE 'unfavourable' END AS level FROM sec2),
as_of AS (SELECT max(fetched_at)::DATE AS d FROM macro_payloads),
dated AS (SELECT series_id, obs_date, value FROM merged WHERE obs_date IS NOT NULL),
dcount AS (SELECT series_id, count(*) AS c FROM dated GROUP BY series_id),
fallback_vals AS (SELECT * FROM (VALUES (0, 2.36e0), (1, 2.37e0), (2, 2.33e0), (3, 2.31e0), (4, 2.03e0),
    (5, 2.23e0), (6, 2.30e0), (7, 2.25e0), (8, 2.46e0), (9, 2.40e0), (10, 2.40e0), (11, 2.51e0), (12, 2.56e0),
    (13, 2.51e0), (14, 2.56e0), (15, 2.48e0), (16, 2.43e0), (17, 2.60e0), (18, 2.78e0), (19, 2.75e0)) t(i, value)),
with_fallback AS (
  SELECT d.series_id, d.obs_date, d.value, 'data' AS source FROM dated d JOIN dcount c USING (series_id) WHERE c.c >= 5
  UNION ALL
  SELECT c.series_id, last_day((SELECT d FROM as_of) - to_months(19 - f.i)) AS obs_date, f.value, 'fallback'
  FROM dcount c, fallback_vals f WHERE c.c < 5),
z20 AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS r FROM with_fallback
        QUALIFY r <= 20),
zstats AS (SELECT series_id, arg_max(obs_date, obs_date) AS last_date, arg_max(value, obs_date) AS last_value,
             avg(value) FILTER (WHERE r > 1) AS mean, stddev_samp(value) FILTER (WHERE r > 1) AS sd,
             first(source) AS source FROM z20 GROUP BY series_id),
zscore AS (SELECT *, round_even(CASE WHEN sd IS NULL OR sd = 0 THEN 0e0 ELSE (last_value - mean) / sd END, 3) AS z
           FROM zstats)"""

_CANDIDATE_MARKS = _MARKS.replace("FROM slips)", "FROM new_slips)", 1)

REFERENCE_SQL.update(
    {
        "series_decode": _with(_MACRO) + "SELECT series_id, fetched_at, pos, obs_date, value FROM flat_ok",
        "nested_series_decode": _with(_MACRO) + "SELECT series_id, fetched_at, period, value FROM nested_ok",
        "macro_series_merge": _with(_MACRO) + "SELECT series_id, period, obs_date, value, fetched_at FROM merged",
        "series_latest": _with(_MACRO) + "SELECT series_id, last_period, last_value FROM latest",
        "indicator_snapshot": _with(_MACRO) + "SELECT indicator, value, source FROM snapshot",
        "macro_thresholds": _with(_MACRO) + "SELECT n_points, p25, p75 FROM thresholds",
        "sector_macro_score": _with(_MACRO)
        + "SELECT sector, default_rate, policy_rate, inflation, macro_score, level FROM sector_scores",
        "macro_refresh": _with(_MACRO)
        + "SELECT sector, default_rate, policy_rate, inflation, macro_score, level FROM sector_scores",
        "series_with_fallback": _with(_MACRO) + "SELECT series_id, obs_date, value, source FROM with_fallback",
        "default_rate_zscore": _with(_MACRO)
        + """SELECT series_id, last_date, last_value, mean, sd, z, mean - 0.5e0 * sd AS band_low, mean + 0.5e0 * sd AS band_high,
  CASE WHEN z <= -0.5 THEN 'recommended' WHEN z < 0.5 THEN 'regular' ELSE 'attention' END AS tag, source FROM zscore""",
        "series_moving_average": _with(_MACRO)
        + """SELECT series_id, obs_date, value,
  CASE WHEN count(value) OVER w = 3 THEN avg(value) OVER w END AS ma3 FROM dated
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)""",
        "series_panel": _with(_MACRO)
        + """SELECT series_id, obs_date, value, avg(value) OVER (PARTITION BY series_id) AS series_mean,
  max(obs_date) OVER (PARTITION BY series_id) AS last_date,
  arg_max(value, obs_date) OVER (PARTITION BY series_id) AS last_value FROM dated""",
        "payer_master": _with(*_ALL)
        + """SELECT r.payer_id, r.state, r.industry_code, r.payer_liquidity_1m, r.materiality_trend, r.quantity_score,
  r.materiality_score, r.late_6_15d_share, r.avg_delay_days, r.issuer_liquidity_1m, r.liquidity_3m,
  p.n_slips, p.face_total, p.settled_total, p.avg_delay, p.max_delay, p.late_rate, p.unpaid_rate, p.protest_rate,
  p.issuer_request_rate, p.n_doc_types, p.recovery, p.dup_share, p.n_issuers, p.fraud_flag,
  CASE WHEN p.payer_id IS NULL THEN 1 ELSE 0 END AS no_history
FROM reg r LEFT JOIN prof2 p USING (payer_id)""",
        "duplicate_groups": _with(_MARKS)
        + """SELECT 'id' AS kind, slip_id, arg_min_null(payer_id, (payer_id IS NULL, payer_id, face_value IS NULL, face_value)) AS payer_id,
  NULL::VARCHAR AS issuer_id, NULL::DATE AS due_date,
  arg_min_null(face_value, (payer_id IS NULL, payer_id, face_value IS NULL, face_value)) AS face_value, count(*) AS occurrences
FROM s WHERE slip_id IS NOT NULL GROUP BY slip_id HAVING count(*) > 1
UNION ALL
SELECT 'content', NULL, payer_id, issuer_id, due_day, face_value, count(*) FROM s
WHERE slip_id IS NOT NULL AND payer_id IS NOT NULL AND issuer_id IS NOT NULL AND face_value IS NOT NULL AND due_day IS NOT NULL
GROUP BY payer_id, issuer_id, due_day, face_value HAVING count(*) > 1""",
        "top_duplicate_payers": _with(_MARKS, _FLAGS, _ACTIVITY)
        + """SELECT CAST(row_number() OVER (ORDER BY dup_share DESC, payer_id) AS INTEGER) AS rank, payer_id, dup_share,
  n_dup_any, n_slips, fraud_flag FROM prof2 WHERE dup_share > 0 ORDER BY rank LIMIT 15""",
        "suspect_list": _with(_MARKS, _FLAGS, _ACTIVITY)
        + """SELECT CAST(row_number() OVER (ORDER BY dup_share DESC, payer_id) AS INTEGER) AS rank, payer_id, n_slips,
  n_dup_any, dup_share, n_issuers, reason FROM prof2 WHERE fraud_flag = 1""",
        "issuer_risk_summary": _with(_MARKS, _FLAGS, _ACTIVITY)
        + """SELECT f.issuer_id, count(*) AS n_rows, count(DISTINCT f.payer_id) AS n_payers, sum(f.defaulted) AS n_defaulted,
  sum(f.dup_any) AS n_duplicated, coalesce(sum(f.face_value), 0e0) AS face_total,
  count(DISTINCT CASE WHEN p.fraud_flag = 1 THEN f.payer_id END) AS n_suspect_payers
FROM flags f LEFT JOIN prof2 p ON p.payer_id = f.payer_id WHERE f.issuer_id IS NOT NULL GROUP BY f.issuer_id""",
        "payer_history_status": _with(_REGISTRY)
        + """SELECT c.payer_id,
  CASE WHEN r.payer_id IS NULL THEN 'unregistered' WHEN s.payer_id IS NOT NULL THEN 'history'
       ELSE 'registered_no_slips' END AS history_status,
  CASE WHEN s.payer_id IS NOT NULL THEN 1 ELSE 0 END AS has_slips, c.n AS n_candidate_rows, c.value
FROM (SELECT payer_id, count(*) AS n, coalesce(sum(face_value), 0e0) AS value FROM candidates
      WHERE payer_id IS NOT NULL GROUP BY payer_id) c
LEFT JOIN reg r USING (payer_id)
LEFT JOIN (SELECT DISTINCT payer_id FROM slips WHERE payer_id IS NOT NULL) s USING (payer_id)""",
        "new_payer_profile": f"""WITH ns AS (SELECT * FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM payers p WHERE p.payer_id = c.payer_id))
SELECT count(*) AS n_slips, coalesce(sum(face_value), 0e0) AS total_value, avg(face_value) AS mean_value,
  count(DISTINCT issuer_id) AS n_issuers, count(DISTINCT payer_id) AS n_payers,
  min({_iso('issue_date')}) AS first_issue, max({_iso('issue_date')}) AS last_issue,
  min({_iso('due_date')}) AS first_due, max({_iso('due_date')}) AS last_due FROM ns""",
        "new_payer_fraud": "WITH new_slips AS (SELECT c.*, NULL::VARCHAR AS paid_date, NULL::DOUBLE AS settled_value, "
        "NULL::VARCHAR AS settlement_type, NULL::VARCHAR AS doc_type FROM candidates c "
        "WHERE NOT EXISTS (SELECT 1 FROM payers p WHERE p.payer_id = c.payer_id)),\n"
        + ",\n".join((_CANDIDATE_MARKS, _FLAGS, _ACTIVITY))
        + """
SELECT (SELECT count(*) FROM marked2) AS n_rows,
  (SELECT coalesce(sum(dup_id), 0) FROM marked2) AS n_dup_id,
  (SELECT coalesce(sum(dup_content), 0) FROM marked2) AS n_dup_content,
  (SELECT coalesce(sum(dup_any), 0) FROM marked2) AS n_dup_any,
  (SELECT coalesce(round_even(100e0 * sum(dup_any) / count(*), 2), 0e0) FROM marked2) AS dup_pct,
  (SELECT coalesce(sum(fraud_flag), 0) FROM prof2) AS n_suspects,
  (SELECT count(*) FROM prof2) AS n_payers,
  (SELECT count(*) - coalesce(sum(fraud_flag), 0) FROM prof2) AS n_clean,
  (SELECT count(DISTINCT issuer_id) FROM marked2 WHERE dup_any = 1) AS n_issuers_involved""",
        "portfolio_kpis": _with(*_ALL)
        + """SELECT count(*) AS n_payers, count(*) FILTER (WHERE rating = 'A') AS n_a,
  100e0 * count(*) FILTER (WHERE rating = 'A') / count(*) AS pct_a, avg(score) AS mean_score, min(score) AS min_score,
  max(score) AS max_score, 100e0 * avg(target) AS pct_good,
  100e0 * avg(CASE WHEN rating IN ('A', 'B') THEN 1 ELSE 0 END) AS pct_ab,
  100e0 * avg(CASE WHEN rating IN ('D', 'E') THEN 1 ELSE 0 END) AS pct_de,
  100e0 * avg(fraud_flag) AS pct_fraud, (SELECT coalesce(sum(fraud_flag), 0) FROM prof2) AS n_suspects FROM sp""",
        "portfolio_verdict": _with(*_ALL)
        + """, k AS (SELECT avg(score) AS mean_score, 100e0 * avg(CASE WHEN rating IN ('A', 'B') THEN 1 ELSE 0 END) AS pct_ab,
  100e0 * avg(fraud_flag) AS pct_fraud FROM sp)
SELECT *, CASE WHEN mean_score >= 700 AND pct_ab >= 50 AND pct_fraud < 1 THEN 'recommended'
  WHEN mean_score >= 500 AND pct_ab >= 30 AND pct_fraud < 3 THEN 'caution' ELSE 'not_recommended' END AS verdict FROM k""",
        "exposure_by_rating": _with(*_ALL)
        + """, cp AS (SELECT payer_id, coalesce(sum(face_value), 0e0) AS exposure FROM candidates
  WHERE payer_id IS NOT NULL GROUP BY payer_id)
SELECT rating, count(*) AS n_payers, sum(exposure) AS exposure FROM sp JOIN cp USING (payer_id) GROUP BY rating""",
        "top_exposures": _with(*_ALL)
        + """, cp AS (SELECT payer_id, coalesce(sum(face_value), 0e0) AS exposure FROM candidates
  WHERE payer_id IS NOT NULL GROUP BY payer_id)
SELECT CAST(row_number() OVER (ORDER BY exposure DESC, payer_id) AS INTEGER) AS rank, payer_id, exposure, score, rating
FROM sp JOIN cp USING (payer_id) ORDER BY rank LIMIT 10""",
        "rating_mix": _with(*_ALL)
        + """, cp AS (SELECT DISTINCT payer_id FROM candidates WHERE payer_id IS NOT NULL),
k AS (SELECT sp.* FROM sp JOIN cp USING (payer_id))
SELECT 'all' AS scope, rating, count(*) AS n_payers, count(*) / sum(count(*)) OVER () AS share FROM sp GROUP BY rating
UNION ALL
SELECT 'known', rating, count(*), count(*) / sum(count(*)) OVER () FROM k GROUP BY rating""",
        "score_drivers": _with(*_ALL)
        + """SELECT sp.payer_id, sp.score, sp.rating, r.payer_liquidity_1m, r.materiality_score, r.avg_delay_days, sp.dup_share,
  sp.fraud_flag FROM sp JOIN reg r USING (payer_id)""",
        "export_suspects": _with(_MARKS, _FLAGS, _ACTIVITY)
        + """SELECT payer_id, n_slips, n_dup_id, n_dup_content, n_dup_any, n_issuers, round_even(1000e0 * dup_share, 0) / 10e0 AS dup_pct,
  reason FROM prof2 WHERE fraud_flag = 1""",
        "export_ranking": _with(*_ALL) + "SELECT payer_id, state, industry_code, score, rating, target FROM sp",
        "export_no_history": _with(*_ALL)
        + """SELECT sp.payer_id, sp.state, sp.industry_code, sp.score, sp.rating, r.materiality_score, r.quantity_score,
  r.payer_liquidity_1m, sp.fraud_flag FROM sp JOIN reg r USING (payer_id) WHERE sp.no_history = 1""",
        "payer_score_upsert": _with(*_ALL) + "SELECT payer_id, score, rating, target, fraud_flag FROM sp",
        "streaming_payer_totals": """WITH d AS (SELECT DISTINCT * FROM slips WHERE payer_id IS NOT NULL)
SELECT payer_id, count(*) AS n_rows, sum(face_value) AS face_total,
  sum(CASE WHEN coalesce(settled_value, 0) = 0 AND NOT coalesce(settlement_type IN (
      '5 - Baixa integral por solicitacao do cedente',
      '8 - Baixa integral por solicitacao da instituicao destinataria'), false) THEN 1 ELSE 0 END) AS n_defaulted,
  min(received_at) AS first_received, max(received_at) AS last_received FROM d GROUP BY payer_id""",
        "late_arrivals_report": f"""WITH d AS (SELECT {_iso('issue_date')} AS issued, received_at FROM slips),
l2 AS (SELECT strftime(issued, '%Y-%m') AS month,
        CAST(floor((epoch(received_at) - epoch(issued::TIMESTAMP)) / 86400) AS INTEGER) AS lag_days
      FROM d WHERE issued IS NOT NULL)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE lag_days > 30) AS n_late,
  count(*) FILTER (WHERE lag_days > 30) / count(*) AS late_share, max(lag_days) AS max_lag_days FROM l2 GROUP BY month""",
        "slip_feed_ingest": f"""SELECT slip_id, payer_id, issuer_id, {_iso('issue_date')} AS issue_date, {_iso('due_date')} AS due_date,
  {_iso('paid_date')} AS paid_date, face_value, settled_value, settlement_type, doc_type, received_at
FROM (SELECT DISTINCT * FROM slips)""",
        "dominant_sector": _with(_REGISTRY)
        + r""", cls AS (SELECT payer_id, CASE WHEN regexp_full_match(c7, '[0-9]{7}') THEN TRY_CAST(substr(c7, 1, 2) AS INTEGER) END AS d
  FROM (SELECT payer_id, CASE WHEN regexp_full_match(c0, '[0-9]{6}') THEN '0' || c0 ELSE c0 END AS c7
        FROM (SELECT payer_id, regexp_replace(industry_code, '\.0$', '') AS c0 FROM reg))),
sec AS (SELECT payer_id, CASE WHEN d BETWEEN 1 AND 3 THEN 'agriculture' WHEN d BETWEEN 5 AND 33 THEN 'industry'
       WHEN d BETWEEN 41 AND 43 THEN 'construction' WHEN d BETWEEN 45 AND 47 THEN 'commerce'
       WHEN d BETWEEN 49 AND 53 THEN 'transport' WHEN d BETWEEN 55 AND 56 THEN 'hospitality'
       WHEN d BETWEEN 58 AND 63 THEN 'it' WHEN d BETWEEN 64 AND 66 THEN 'finance'
       WHEN d = 85 THEN 'education' WHEN d BETWEEN 86 AND 88 THEN 'health' ELSE 'services' END AS sector FROM cls),
pv AS (SELECT payer_id, sum(face_value) AS value FROM slips WHERE payer_id IS NOT NULL GROUP BY payer_id),
ps AS (SELECT coalesce(sec.sector, 'services') AS sector, coalesce(sum(pv.value), 0e0) AS value
       FROM pv LEFT JOIN sec USING (payer_id) GROUP BY 1)
SELECT sector, round_even(value, 2) AS value,
  CASE WHEN (SELECT sum(value) FROM ps) <> 0 THEN round_even(100e0 * value / (SELECT sum(value) FROM ps), 1) END AS share_pct
FROM ps ORDER BY value DESC, sector LIMIT 1""",
    }
)

_CLASS = r"""cls AS (SELECT *, CASE WHEN regexp_full_match(c7, '[0-9]{7}')
                    THEN substr(c7, 1, 2) || '.' || substr(c7, 3, 2) || '-' || substr(c7, 5, 1) END AS industry_class
  FROM (SELECT *, CASE WHEN regexp_full_match(c0, '[0-9]{6}') THEN '0' || c0 ELSE c0 END AS c7
        FROM (SELECT *, regexp_replace(industry_code, '\.0$', '') AS c0 FROM sp)))"""

_NAMES = """names AS (SELECT c.industry_class, coalesce(n.industry_name, 'not identified') AS industry_name
  FROM (SELECT DISTINCT industry_class FROM cls WHERE industry_class IS NOT NULL) c
  LEFT JOIN industry_names n USING (industry_class)),
named AS (SELECT *, CASE WHEN length(industry_name) <= 45 THEN industry_name ELSE substr(industry_name, 1, 45) || '…' END
  AS short_name FROM names)"""

_PROFILE = """prof_ind AS (SELECT industry_class, count(*) AS n_payers, CAST(round_even(avg(score), 0) AS INTEGER) AS mean_score,
    round_even(100e0 * avg(fraud_flag), 1) AS suspect_pct,
    (SELECT rating FROM cls c2 WHERE c2.industry_class = cls.industry_class GROUP BY rating
     ORDER BY count(*) DESC, rating LIMIT 1) AS top_rating
  FROM cls WHERE industry_class IS NOT NULL GROUP BY industry_class),
profile AS (SELECT p.*, n.industry_name, n.short_name FROM prof_ind p LEFT JOIN named n USING (industry_class))"""

_BOX = """box AS (SELECT g.*, s.n, s.q[1] AS q1, s.q[2] AS median, s.q[3] AS q3, s.q[3] - s.q[1] AS iqr FROM groups g
  LEFT JOIN (SELECT {keys}, count(*) AS n, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM vals
             WHERE value IS NOT NULL GROUP BY ALL) s USING ({keys})),
box2 AS (SELECT b.{key_list}, coalesce(b.n, 0) AS n, b.q1, b.median, b.q3, b.iqr,
    (SELECT min(v.value) FROM vals v WHERE {match} AND v.value >= b.q1 - 1.5e0 * b.iqr) AS lower_whisker,
    (SELECT max(v.value) FROM vals v WHERE {match} AND v.value <= b.q3 + 1.5e0 * b.iqr) AS upper_whisker,
    (SELECT count(*) FROM vals v WHERE {match} AND (v.value < b.q1 - 1.5e0 * b.iqr OR v.value > b.q3 + 1.5e0 * b.iqr))
      AS n_outliers FROM box b)"""


def _box(keys: list[str]) -> str:
    match = " AND ".join(f"v.{k} = b.{k}" for k in keys)
    return _BOX.format(keys=", ".join(keys), key_list=", b.".join(keys), match=match)


_FEATURES = (
    "payer_liquidity_1m",
    "materiality_trend",
    "quantity_score",
    "materiality_score",
    "late_6_15d_share",
    "avg_delay_days",
    "target",
)

_MASTER_LABEL = """ml AS (SELECT r.*, CASE WHEN coalesce(p.n_defaults, 0) = 0 THEN 1 ELSE 0 END AS target
  FROM reg r LEFT JOIN prof2 p USING (payer_id))"""


def _corr_sql() -> str:
    parts = []
    for a in _FEATURES:
        for b in _FEATURES:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, regr_sxy({a}, {b}) AS sxy, "
                f"regr_syy({a}, {b}) AS saa, regr_sxx({a}, {b}) AS sbb FROM ml"
            )
    return "pairs AS (" + "\nUNION ALL ".join(parts) + "),\ncorr AS (SELECT col_a, col_b, n, CASE WHEN n >= 2 AND saa > 0 AND sbb > 0 THEN sxy / sqrt(saa * sbb) END AS r FROM pairs)"


_MASTER_COLUMNS = (
    "payer_id, state, industry_code, payer_liquidity_1m, materiality_trend, quantity_score, materiality_score, "
    "late_6_15d_share, avg_delay_days, issuer_liquidity_1m, liquidity_3m, n_slips, face_total, settled_total, avg_delay, "
    "max_delay, late_rate, unpaid_rate, protest_rate, issuer_request_rate, n_doc_types, recovery, dup_share, n_issuers, "
    "fraud_flag, no_history"
).split(", ")


def _null_profile_sql() -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _MASTER_COLUMNS)
    return (
        _with(*_ALL)
        + """, master AS (SELECT r.*, p.n_slips, p.face_total, p.settled_total, p.avg_delay, p.max_delay, p.late_rate,
  p.unpaid_rate, p.protest_rate, p.issuer_request_rate, p.n_doc_types, p.recovery, p.dup_share, p.n_issuers, p.fraud_flag,
  CASE WHEN p.payer_id IS NULL THEN 1 ELSE 0 END AS no_history FROM reg r LEFT JOIN prof2 p USING (payer_id)),
counts AS (SELECT count(*) AS _n, """
        + counts
        + """ FROM master WHERE no_history = 0),
long AS (UNPIVOT counts ON COLUMNS(* EXCLUDE (_n)) INTO NAME column_name VALUE n_null)
SELECT column_name, round_even(100e0 * n_null / _n, 1) AS pct_null FROM long WHERE round_even(100e0 * n_null / _n, 1) > 0"""
    )


_VERDICT = """CASE WHEN {m} >= 700 AND {ab} >= 50 AND {fr} < 1 THEN 'recommended'
  WHEN {m} >= 500 AND {ab} >= 30 AND {fr} < 3 THEN 'caution' ELSE 'not_recommended' END"""

_KNOWN = """cp AS (SELECT payer_id, coalesce(sum(face_value), 0e0) AS exposure FROM candidates
  WHERE payer_id IS NOT NULL GROUP BY payer_id),
known AS (SELECT sp.*, cp.exposure FROM sp JOIN cp USING (payer_id)),
kv AS (SELECT count(*) AS n_payers, coalesce(sum(exposure), 0e0) AS exposure, min(score) AS min_score,
  max(score) AS max_score, avg(score) AS mean_score, count(*) FILTER (WHERE rating IN ('A', 'B')) AS n_ab,
  100e0 * avg(CASE WHEN rating IN ('A', 'B') THEN 1 ELSE 0 END) AS pct_ab,
  count(*) FILTER (WHERE fraud_flag = 1) AS n_suspects, 100e0 * avg(fraud_flag) AS pct_fraud FROM known),
kvv AS (SELECT n_payers, exposure,
  CASE WHEN n_payers > 0 AND (SELECT coalesce(sum(face_value), 0e0) FROM candidates) <> 0
       THEN 100e0 * exposure / (SELECT sum(face_value) FROM candidates) END AS exposure_pct,
  min_score, max_score, mean_score, CASE WHEN n_payers > 0 THEN n_ab END AS n_ab, pct_ab,
  CASE WHEN n_payers > 0 THEN n_suspects END AS n_suspects, pct_fraud,
  CASE WHEN n_payers > 0 THEN """ + _VERDICT.format(m="mean_score", ab="pct_ab", fr="pct_fraud") + """ END AS verdict FROM kv)"""

REFERENCE_SQL.update(
    {
        "industry_name_lookup": _with(*_ALL, _CLASS, _NAMES) + "SELECT industry_class, industry_name, short_name FROM named",
        "industry_profile": _with(*_ALL, _CLASS, _NAMES, _PROFILE)
        + "SELECT industry_class, n_payers, mean_score, suspect_pct, top_rating, industry_name, short_name FROM profile",
        "top_industries": _with(*_ALL, _CLASS, _NAMES, _PROFILE)
        + """SELECT CAST(row_number() OVER (ORDER BY n_payers DESC, industry_class) AS INTEGER) AS rank, industry_class,
  n_payers, mean_score, short_name FROM profile ORDER BY rank LIMIT 7""",
        "industry_macro_profile": _with(*_ALL, _CLASS, _NAMES, _PROFILE, _MACRO)
        + r"""SELECT p.industry_class, p.n_payers, p.mean_score, x.sector, s.macro_score, s.level FROM profile p
JOIN (SELECT industry_class, CASE WHEN d BETWEEN 1 AND 3 THEN 'agriculture' WHEN d BETWEEN 5 AND 33 THEN 'industry'
       WHEN d BETWEEN 41 AND 43 THEN 'construction' WHEN d BETWEEN 45 AND 47 THEN 'commerce'
       WHEN d BETWEEN 49 AND 53 THEN 'transport' WHEN d BETWEEN 55 AND 56 THEN 'hospitality'
       WHEN d BETWEEN 58 AND 63 THEN 'it' WHEN d BETWEEN 64 AND 66 THEN 'finance'
       WHEN d = 85 THEN 'education' WHEN d BETWEEN 86 AND 88 THEN 'health' ELSE 'services' END AS sector
      FROM (SELECT industry_class, TRY_CAST(substr(industry_class, 1, 2) AS INTEGER) AS d FROM profile)) x USING (industry_class)
LEFT JOIN sector_scores s ON s.sector = x.sector""",
        "delay_box_by_state": _with(_REGISTRY)
        + """, groups AS (SELECT state FROM reg WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 12),
vals AS (SELECT r.state, r.avg_delay_days AS value FROM reg r JOIN groups USING (state)),
"""
        + _box(["state"])
        + "\nSELECT state, n, q1, median, q3, iqr, lower_whisker, upper_whisker, n_outliers FROM box2",
        "box_by_label": _with(*_ALL, _MASTER_LABEL)
        + """, vals AS (SELECT 'materiality_trend' AS column_name, target, materiality_trend AS value FROM ml
  UNION ALL SELECT 'payer_liquidity_1m', target, payer_liquidity_1m FROM ml),
groups AS (SELECT DISTINCT column_name, target FROM vals),
"""
        + _box(["column_name", "target"])
        + "\nSELECT column_name, target, n, q1, median, q3, iqr, lower_whisker, upper_whisker, n_outliers FROM box2",
        "distribution_centres": _with(_REGISTRY)
        + """, vals AS (UNPIVOT (SELECT materiality_trend, quantity_score, materiality_score, payer_liquidity_1m,
  issuer_liquidity_1m, liquidity_3m FROM reg) ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, count(value) AS n, quantile_cont(value, 0.5) AS median, avg(value) AS mean FROM vals GROUP BY 1""",
        "correlation_matrix": _with(*_ALL, _MASTER_LABEL, _corr_sql()) + "SELECT col_a, col_b, n, r FROM corr",
        "label_correlation": _with(*_ALL, _MASTER_LABEL, _corr_sql())
        + "SELECT col_a AS feature, r FROM corr WHERE col_b = 'target' AND col_a <> 'target'",
        "null_profile": _null_profile_sql(),
        "histogram": _with(*_ALL)
        + """, b AS (SELECT min(score)::DOUBLE AS lo, max(score)::DOUBLE AS hi, (max(score) - min(score)) / 40e0 AS w FROM sp),
binned AS (SELECT CASE WHEN w > 0 THEN least(CAST(floor((score - lo) / w) AS INTEGER) + 1, 40) ELSE 1 END AS bin
           FROM sp, b WHERE score IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 41) t(i))
SELECT NULL::VARCHAR AS group_value, bins.bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper,
  (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n FROM bins, b""",
        "roc_curve": _with(*_ALL)
        + """, pr AS (SELECT target, materiality_trend / 10e0 AS p FROM sp WHERE materiality_trend IS NOT NULL),
t AS (SELECT p AS threshold, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
      FROM pr GROUP BY p),
c AS (SELECT threshold, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM t
      WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tot AS (SELECT count(*) FILTER (WHERE target = 1) AS P, count(*) FILTER (WHERE target = 0) AS N FROM pr)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr, CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr FROM c, tot""",
        "average_precision": _with(*_ALL)
        + """, pr AS (SELECT target, materiality_trend / 10e0 AS p FROM sp WHERE materiality_trend IS NOT NULL),
t AS (SELECT p, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg FROM pr GROUP BY p),
c AS (SELECT pos, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM t
      WINDOW w AS (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tot AS (SELECT count(*) FILTER (WHERE target = 1) AS P FROM pr)
SELECT CASE WHEN max(P) > 0 THEN sum(pos / P * (tp / (tp + fp))) END AS ap FROM c, tot""",
        "ml_opinion_kpis": _with(*_ALL)
        + """, pr AS (SELECT score, coalesce(round_even(materiality_trend / 10e0, 1), 0e0) AS probability FROM sp),
f AS (SELECT *, CASE WHEN score >= 800 AND probability < 30 THEN 1 ELSE 0 END AS hl,
  CASE WHEN score < 300 AND probability >= 70 THEN 1 ELSE 0 END AS lh FROM pr)
SELECT avg(probability) AS mean_prob, quantile_cont(probability, 0.5) AS median_prob,
  count(*) FILTER (WHERE probability >= 40) AS n_ge40, 100e0 * count(*) FILTER (WHERE probability >= 40) / count(*) AS pct_ge40,
  count(*) FILTER (WHERE probability < 20) AS n_lt20, 100e0 * count(*) FILTER (WHERE probability < 20) / count(*) AS pct_lt20,
  sum(hl) AS n_high_low, sum(lh) AS n_low_high, sum(greatest(hl, lh)) AS n_divergent,
  count(*) - sum(greatest(hl, lh)) AS n_agree FROM f""",
        "known_payer_verdict": _with(*_ALL, _KNOWN)
        + """SELECT n_payers, exposure, exposure_pct, min_score, max_score, mean_score, n_ab, pct_ab, n_suspects, pct_fraud,
  verdict FROM kvv""",
        "export_known_payers": _with(*_ALL, _KNOWN)
        + """SELECT k.payer_id, k.state, k.industry_code, k.score, k.rating, k.fraud_flag, r.payer_liquidity_1m,
  round_even(k.exposure, 2) AS exposure FROM known k JOIN reg r USING (payer_id)""",
        "payer_ranking": _with(*_ALL)
        + """SELECT CAST(row_number() OVER (ORDER BY score DESC, payer_id) AS INTEGER) AS rank, payer_id, state, industry_code,
  score, rating, target FROM sp ORDER BY rank LIMIT 300""",
        "registry_validation": """WITH c AS (SELECT
  (SELECT count(*) - count(DISTINCT payer_id) FROM payers) AS repeated_row,
  count(*) FILTER (WHERE state IS NOT NULL AND NOT regexp_full_match(state, '[A-Z]{2}')) AS state_malformed,
  count(*) FILTER (WHERE industry_code IS NOT NULL AND NOT regexp_full_match(industry_code, '[0-9]{7}')) AS code_malformed,
  count(*) FILTER (WHERE payer_liquidity_1m NOT BETWEEN 0 AND 1 OR late_6_15d_share NOT BETWEEN 0 AND 1
                   OR issuer_liquidity_1m NOT BETWEEN 0 AND 1 OR liquidity_3m NOT BETWEEN 0 AND 1) AS liquidity_out_of_range,
  count(*) FILTER (WHERE materiality_trend NOT BETWEEN 0 AND 1000 OR quantity_score NOT BETWEEN 0 AND 1000
                   OR materiality_score NOT BETWEEN 0 AND 1000) AS score_out_of_range,
  count(*) FILTER (WHERE payer_liquidity_1m IS NULL OR materiality_trend IS NULL OR quantity_score IS NULL
                   OR materiality_score IS NULL OR late_6_15d_share IS NULL OR avg_delay_days IS NULL) AS missing_features
  FROM payers)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows FROM (UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE n_rows)""",
        "slip_validation": f"""WITH s AS (SELECT sl.*, {_iso('issue_date')} AS i, {_iso('due_date')} AS d, {_iso('paid_date')} AS pd,
    EXISTS (SELECT 1 FROM payers p WHERE p.payer_id = sl.payer_id) AS known FROM slips sl),
c AS (SELECT count(*) FILTER (WHERE slip_id IS NULL) AS null_slip_id,
  count(*) FILTER (WHERE payer_id IS NULL) AS null_payer,
  count(*) FILTER (WHERE payer_id IS NOT NULL AND NOT known) AS unregistered_payer,
  count(*) FILTER (WHERE i IS NULL) AS bad_issue_date,
  count(*) FILTER (WHERE d IS NULL) AS bad_due_date,
  count(*) FILTER (WHERE paid_date IS NOT NULL AND pd IS NULL) AS bad_paid_date,
  count(*) FILTER (WHERE d < i) AS due_before_issue,
  count(*) FILTER (WHERE face_value IS NULL OR face_value <= 0) AS bad_face_value,
  (SELECT count(*) FROM slips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM slips)) AS exact_redelivery FROM s)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows FROM (UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE n_rows)""",
        "payer_filter": "SELECT DISTINCT ON (payer_id) * FROM payers",
        "issue_date_filter": "SELECT * FROM slips",
        "active_payers": """SELECT r.payer_id, count(s.payer_id) AS n_filtered_slips FROM (SELECT DISTINCT payer_id FROM payers) r
LEFT JOIN slips s USING (payer_id) GROUP BY r.payer_id""",
        "top_duplicate_groups": _with(_MARKS)
        + """, g AS (SELECT 'id' AS kind, slip_id, arg_min_null(payer_id, (payer_id IS NULL, payer_id, face_value IS NULL, face_value)) AS payer_id,
  NULL::DATE AS due_date, arg_min_null(face_value, (payer_id IS NULL, payer_id, face_value IS NULL, face_value)) AS face_value,
  count(*) AS occurrences FROM s WHERE slip_id IS NOT NULL GROUP BY slip_id HAVING count(*) > 1
UNION ALL
SELECT 'content', NULL, payer_id, due_day, face_value, count(*) FROM s
WHERE slip_id IS NOT NULL AND payer_id IS NOT NULL AND issuer_id IS NOT NULL AND face_value IS NOT NULL AND due_day IS NOT NULL
GROUP BY payer_id, issuer_id, due_day, face_value HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, kind NULLS LAST, slip_id NULLS LAST, payer_id NULLS LAST,
  due_date NULLS LAST, face_value NULLS LAST) AS INTEGER) AS rank, kind, slip_id, payer_id, due_date, face_value, occurrences
FROM g ORDER BY rank LIMIT 20""",
    }
)

REFERENCE_SQL["verdict_warnings"] = (
    _with(*_ALL, _MACRO)
    + """, v AS (SELECT """
    + _VERDICT.format(m="m", ab="ab", fr="fr")
    + """ AS verdict FROM (SELECT avg(score) AS m, 100e0 * avg(CASE WHEN rating IN ('A', 'B') THEN 1 ELSE 0 END) AS ab,
    100e0 * avg(fraud_flag) AS fr FROM sp)),
t AS (SELECT coalesce((SELECT CASE WHEN z <= -0.5 THEN 'recommended' WHEN z < 0.5 THEN 'regular' ELSE 'attention' END
                       FROM zscore WHERE series_id = 'default_pj_total'), 'regular') AS macro_tag),
pr AS (SELECT score, coalesce(round_even(materiality_trend / 10e0, 1), 0e0) AS probability FROM sp),
d AS (SELECT 100e0 * avg(CASE WHEN (score >= 800 AND probability < 30) OR (score < 300 AND probability >= 70)
                          THEN 1 ELSE 0 END) AS pct_divergent FROM pr)
SELECT verdict, macro_tag, CASE WHEN macro_tag = 'attention' AND verdict = 'recommended' THEN 1 ELSE 0 END AS macro_warning,
  pct_divergent, CASE WHEN pct_divergent > 5 THEN 1 ELSE 0 END AS divergence_warning FROM v, t, d"""
)

REFERENCE_SQL["issuer_concentration"] = """WITH per AS (SELECT issuer_id, count(*) AS n_slips, count(DISTINCT payer_id) AS n_payers,
    coalesce(sum(face_value), 0e0) AS value FROM candidates WHERE issuer_id IS NOT NULL GROUP BY issuer_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY value DESC, issuer_id) AS INTEGER) AS rank FROM per)
SELECT rank, issuer_id, n_slips, n_payers, value,
  CASE WHEN (SELECT sum(face_value) FROM candidates) <> 0 THEN value / (SELECT sum(face_value) FROM candidates) END AS share,
  CASE WHEN (SELECT sum(face_value) FROM candidates) <> 0
       THEN sum(value) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (SELECT sum(face_value) FROM candidates)
  END AS cum_share FROM r"""

import re as _re

# The duplicate-detection CTEs once more, over the portfolio slips of unregistered
# payers and under prefixed names, so they can sit beside the slip-history ones.
_NEW_SLIPS = """new_slips AS (SELECT c.*, NULL::VARCHAR AS paid_date, NULL::DOUBLE AS settled_value,
  NULL::VARCHAR AS settlement_type, NULL::VARCHAR AS doc_type FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM payers p WHERE p.payer_id = c.payer_id))"""
_NEW_FRAUD = _re.sub(
    r"\b(s|rep_ids|rep_content|marked2|marked|flags|act|prof2|prof)\b",
    lambda m: "n_" + m.group(1),
    ",\n".join((_CANDIDATE_MARKS, _FLAGS, _ACTIVITY)),
)
_COVERAGE = """cpv AS (SELECT payer_id, coalesce(sum(face_value), 0e0) AS value FROM candidates GROUP BY payer_id),
jh AS (SELECT cpv.*, h.payer_id IS NOT NULL AS hist FROM cpv
       LEFT JOIN (SELECT payer_id FROM sp WHERE no_history = 0) h USING (payer_id)),
cov AS (SELECT count(*) AS total_payers, count(*) FILTER (WHERE hist) AS with_history,
          count(*) - count(*) FILTER (WHERE hist) AS without_history, coalesce(sum(value), 0e0) AS total_value,
          coalesce(sum(value) FILTER (WHERE NOT hist), 0e0) AS value_without_history FROM jh),
nf AS (SELECT coalesce(sum(fraud_flag), 0) AS new_suspects FROM n_prof2),
review AS (SELECT without_history, CASE WHEN total_value <> 0 THEN value_without_history / total_value END AS value_share,
             new_suspects FROM cov, nf),
review2 AS (SELECT *, CASE WHEN without_history = 0 THEN NULL
                           WHEN new_suspects = 0 AND value_share < 0.2 THEN 'advised' ELSE 'mandatory' END AS review
            FROM review)"""

REFERENCE_SQL["new_payer_verdict"] = (
    _with(*_ALL, _NEW_SLIPS, _NEW_FRAUD, _COVERAGE) + "SELECT without_history, value_share, new_suspects, review FROM review2"
)
REFERENCE_SQL["portfolio_assessment"] = (
    _with(*_ALL, _NEW_SLIPS, _NEW_FRAUD, _COVERAGE, _KNOWN)
    + """, pv AS (SELECT """
    + _VERDICT.format(m="m", ab="ab", fr="fr")
    + """ AS verdict FROM (SELECT avg(score) AS m, 100e0 * avg(CASE WHEN rating IN ('A', 'B') THEN 1 ELSE 0 END) AS ab,
    100e0 * avg(fraud_flag) AS fr FROM sp))
SELECT c.total_payers, c.with_history, c.without_history, round_even(c.total_value, 2) AS total_value,
  round_even(c.value_without_history, 2) AS value_without_history, (SELECT count(*) FROM known) AS known_payers,
  (SELECT count(*) FROM new_slips) AS new_slips, r.new_suspects, pv.verdict, kvv.verdict AS known_verdict, r.review
FROM cov c, review2 r, pv, kvv"""
)

REFERENCE_SQL["payer_concentration"] = """WITH per AS (SELECT payer_id, count(*) AS n_slips, count(DISTINCT issuer_id) AS n_issuers,
    coalesce(sum(face_value), 0e0) AS value FROM candidates WHERE payer_id IS NOT NULL GROUP BY payer_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY value DESC, payer_id) AS INTEGER) AS rank FROM per)
SELECT rank, payer_id, n_slips, n_issuers, value,
  CASE WHEN (SELECT sum(face_value) FROM candidates) <> 0 THEN value / (SELECT sum(face_value) FROM candidates) END AS share,
  CASE WHEN (SELECT sum(face_value) FROM candidates) <> 0
       THEN sum(value) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (SELECT sum(face_value) FROM candidates)
  END AS cum_share FROM r"""

REFERENCE_SQL["purchase_selection"] = (
    _with(*_ALL)
    + """, kp AS (SELECT payer_id, coalesce(sum(face_value), 0e0) AS exposure FROM candidates WHERE payer_id IS NOT NULL GROUP BY payer_id),
k AS (SELECT sp.payer_id, score, rating, fraud_flag, exposure FROM sp JOIN kp USING (payer_id)),
r AS (SELECT *, row_number() OVER w AS rank, avg(score) OVER w AS mean, avg(CASE WHEN rating IN ('A', 'B') THEN 1e0 ELSE 0e0 END) OVER w AS ab,
        sum(exposure) OVER w AS exposure_to_here
      FROM k WHERE fraud_flag IS DISTINCT FROM 1 WINDOW w AS (ORDER BY score DESC, payer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
l AS (SELECT coalesce(max(rank), 0) AS last FROM r WHERE mean >= 700 AND ab >= 0.5)
SELECT payer_id, score, rating, fraud_flag, exposure, rank, CASE WHEN rank <= last THEN 1 ELSE 0 END AS selected, exposure_to_here FROM r, l
UNION ALL SELECT payer_id, score, rating, fraud_flag, exposure, NULL, 0, NULL FROM k WHERE fraud_flag = 1"""
)

REFERENCE_SQL["portfolio_expected_loss"] = (
    _with(_REGISTRY, _CAP, _SCORE, _MARKS, _FLAGS)
    + """, names AS (SELECT unnest(['A', 'B', 'C', 'D', 'E', 'unrated']) AS rating),
h AS (SELECT coalesce(r.rating, 'unrated') AS rating, coalesce(sum(face_value), 0e0) AS history_value,
        coalesce(sum(face_value) FILTER (WHERE defaulted = 1), 0e0) AS lost FROM flags f LEFT JOIN rated r USING (payer_id) GROUP BY 1),
o AS (SELECT coalesce(r.rating, 'unrated') AS rating, count(*) AS n, coalesce(sum(face_value), 0e0) AS exposure
      FROM candidates c LEFT JOIN rated r USING (payer_id) GROUP BY 1)
SELECT rating, coalesce(history_value, 0e0) AS history_value, CASE WHEN history_value <> 0 THEN lost / history_value END AS loss_rate,
  coalesce(n, 0) AS n_offered, coalesce(exposure, 0e0) AS exposure,
  coalesce(exposure, 0e0) * CASE WHEN history_value <> 0 THEN lost / history_value END AS expected_loss
FROM names LEFT JOIN h USING (rating) LEFT JOIN o USING (rating)"""
)

REFERENCE_SQL["fraud_threshold_grid"] = (
    _with(_MARKS, _FLAGS, _ACTIVITY)
    + """, value AS (SELECT payer_id, coalesce(sum(face_value), 0e0) AS value, max(defaulted) AS bad FROM flags WHERE payer_id IS NOT NULL GROUP BY payer_id),
p AS (SELECT dup_share, n_issuers, value, bad FROM prof2 JOIN value USING (payer_id)),
g AS (SELECT s.share_pct, i.issuer_threshold FROM range(1, 31) s(share_pct), range(2, 31) i(issuer_threshold))
SELECT CAST(share_pct AS INTEGER) AS share_pct, CAST(issuer_threshold AS INTEGER) AS issuer_threshold,
  count(*) FILTER (WHERE dup_share >= share_pct / 100) AS n_by_share, count(*) FILTER (WHERE n_issuers >= issuer_threshold) AS n_by_issuers,
  count(*) FILTER (WHERE dup_share >= share_pct / 100 OR n_issuers >= issuer_threshold) AS n_suspects,
  count(*) FILTER (WHERE bad = 1 AND (dup_share >= share_pct / 100 OR n_issuers >= issuer_threshold)) AS n_defaulted,
  coalesce(sum(value) FILTER (WHERE dup_share >= share_pct / 100 OR n_issuers >= issuer_threshold), 0e0) AS suspect_value
FROM g, p GROUP BY ALL"""
)

REFERENCE_SQL["incoming_duplicates"] = f"""WITH r AS (SELECT DISTINCT * FROM slips WHERE slip_id IS NOT NULL),
i AS (SELECT slip_id, min(received_at) AS first_id FROM r GROUP BY slip_id),
c AS (SELECT payer_id, issuer_id, face_value, due_date, min(received_at) AS first_content FROM r
      WHERE {_iso('due_date')} IS NOT NULL GROUP BY ALL),
a AS (SELECT r.*, CASE WHEN first_id < received_at THEN first_id END AS by_id,
        CASE WHEN first_content < received_at THEN first_content END AS by_content
      FROM r LEFT JOIN i USING (slip_id) LEFT JOIN c USING (payer_id, issuer_id, face_value, due_date))
SELECT slip_id, payer_id, issuer_id, face_value, due_date, received_at, CASE WHEN by_id IS NULL THEN 0 ELSE 1 END AS repeats_id,
  CASE WHEN by_content IS NULL THEN 0 ELSE 1 END AS repeats_content, least(by_id, by_content) AS first_received_at
FROM a WHERE by_id IS NOT NULL OR by_content IS NOT NULL"""
