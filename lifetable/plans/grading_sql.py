"""Reference SQL (DuckDB dialect) for grade analyses, written from the definitions.

The tables are views named patients, tiles, followups and split_manifest. These texts are
independent of the Spark plans (the concordance index, for one, is a plain pair join) and serve
as checks of the Spark results.
"""

# Distinct subjects, overall survival present, censored at 60 months, known grade and its group.
_GRADED = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), c AS (
  SELECT SAMPLE_ID,
         CASE WHEN OSTime > 60 THEN 60.0 ELSE OSTime END AS time,
         CASE WHEN OSTime > 60 THEN 0 ELSE OS END AS event,
         upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade,
         lepidic_per, acinar_per, papillary_per, micropapillary_per, solid_per
  FROM p WHERE OSTime IS NOT NULL AND NOT isnan(OSTime) AND OS IS NOT NULL
), g AS (
  SELECT *, CASE WHEN grade = 'G1' THEN 'G1' WHEN grade IN ('G1-G2', 'G2') THEN 'G2' ELSE 'G3' END AS grp
  FROM c WHERE grade IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
)
"""

KAPLAN_MEIER_BY_GRADE = _GRADED + """
, et AS (
  SELECT grp, time, count(*) AS n, sum(event) AS d, count(*) - sum(event) AS c FROM g GROUP BY grp, time
), rs AS (
  SELECT *, sum(n) OVER (PARTITION BY grp ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n_risk FROM et
), km AS (
  SELECT grp, time, n_risk, d AS n_event, c AS n_censored,
         product(1 - d / n_risk) OVER (PARTITION BY grp ORDER BY time ROWS UNBOUNDED PRECEDING) AS survival
  FROM rs
)
SELECT grp, time, CAST(n_risk AS BIGINT) AS n_risk, CAST(n_event AS BIGINT) AS n_event,
       CAST(n_censored AS BIGINT) AS n_censored, survival FROM km
UNION ALL
SELECT grp, 0.0, CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1.0
FROM g GROUP BY grp HAVING min(time) > 0
"""

SURVIVAL_AT_60_BY_GRADE = _GRADED + """
, et AS (
  SELECT grp, time, count(*) AS n, sum(event) AS d FROM g GROUP BY grp, time
), rs AS (
  SELECT *, sum(n) OVER (PARTITION BY grp ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n_risk FROM et
), est AS (
  SELECT grp, product(1 - d / n_risk) AS s,
         sum(CASE WHEN n_risk > d THEN d / (n_risk * (n_risk - d)) ELSE 0 END) AS v
  FROM rs WHERE time <= 60 GROUP BY grp
), cnt AS (
  SELECT grp, count(*) AS subjects, sum(event) AS events FROM g GROUP BY grp
), grid AS (SELECT unnest(['G1', 'G2', 'G3']) AS grp)
SELECT grid.grp, CAST(coalesce(subjects, 0) AS BIGINT) AS subjects, CAST(coalesce(events, 0) AS BIGINT) AS events,
       s AS survival_60,
       CASE WHEN s >= 1 THEN 1.0 WHEN s <= 0 THEN 0.0 ELSE pow(s, exp(1.959964 * sqrt(v) / abs(ln(s)))) END AS ci_lower,
       CASE WHEN s >= 1 THEN 1.0 WHEN s <= 0 THEN 0.0 ELSE pow(s, exp(-1.959964 * sqrt(v) / abs(ln(s)))) END AS ci_upper
FROM grid LEFT JOIN cnt USING (grp) LEFT JOIN est USING (grp)
"""

AT_RISK_BY_GRADE = _GRADED + """
, grid AS (SELECT grp, tick FROM (SELECT unnest(['G1', 'G2', 'G3']) AS grp) CROSS JOIN
           (SELECT unnest([0.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0]) AS tick))
SELECT grid.grp, grid.tick,
       CAST(count(CASE WHEN g.time > grid.tick THEN 1 END) AS BIGINT) AS at_risk,
       CAST(count(CASE WHEN g.time <= grid.tick AND g.event = 0 THEN 1 END) AS BIGINT) AS censored,
       CAST(count(CASE WHEN g.time <= grid.tick AND g.event = 1 THEN 1 END) AS BIGINT) AS events
FROM grid LEFT JOIN g ON g.grp = grid.grp
GROUP BY grid.grp, grid.tick
"""

GRADE_CONCORDANCE_PAIRS = _GRADED + """
, r AS (SELECT time, event, CASE grp WHEN 'G1' THEN 1 WHEN 'G2' THEN 2 ELSE 3 END AS risk FROM g),
pairs AS (
  SELECT a.risk AS ri, b.risk AS rj FROM r a JOIN r b
    ON a.event = 1 AND (a.time < b.time OR (a.time = b.time AND b.event = 0))
)
SELECT CAST(count(*) AS BIGINT) AS comparable,
       CAST(count(CASE WHEN ri > rj THEN 1 END) AS BIGINT) AS concordant,
       CAST(count(CASE WHEN ri = rj THEN 1 END) AS BIGINT) AS tied_risk,
       CASE WHEN count(*) > 0 THEN (count(CASE WHEN ri > rj THEN 1 END) + 0.5 * count(CASE WHEN ri = rj THEN 1 END)) / count(*) END AS c_index
FROM pairs
"""

RECODED_GRADES = _GRADED.replace("FROM p WHERE OSTime IS NOT NULL AND NOT isnan(OSTime) AND OS IS NOT NULL", "FROM p") + """
SELECT SAMPLE_ID, grade, grp FROM g
"""

WHO_GRADE = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), s AS (
  SELECT SAMPLE_ID,
         CASE WHEN isnan(lepidic_per) THEN NULL ELSE lepidic_per END AS lep,
         CASE WHEN isnan(acinar_per) THEN NULL ELSE acinar_per END AS aci,
         CASE WHEN isnan(papillary_per) THEN NULL ELSE papillary_per END AS pap,
         CASE WHEN isnan(micropapillary_per) THEN NULL ELSE micropapillary_per END AS mic,
         CASE WHEN isnan(solid_per) THEN NULL ELSE solid_per END AS sol
  FROM p
)
SELECT SAMPLE_ID,
       CASE WHEN coalesce(mic + sol >= 0.2, false) THEN 'G3'
            WHEN coalesce(lep > aci AND lep > pap, false) THEN 'G1' ELSE 'G2' END AS who_grade
FROM s
"""

EVENT_COUNTS = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), l AS (
  SELECT 'OS' AS endpoint, OSTime AS t, OS AS e, grade FROM p
  UNION ALL SELECT 'DSS', DSSTime, DSS, grade FROM p
  UNION ALL SELECT 'PFI', PFITime, PFI, grade FROM p
), c AS (
  SELECT endpoint, CASE WHEN t > 60 THEN 0 ELSE e END AS event, upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade
  FROM l WHERE t IS NOT NULL AND NOT isnan(t) AND e IS NOT NULL
), g AS (
  SELECT endpoint, event, CASE WHEN grade = 'G1' THEN 'G1' WHEN grade IN ('G1-G2', 'G2') THEN 'G2' ELSE 'G3' END AS grp
  FROM c WHERE grade IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
), x AS (SELECT endpoint, grp, event FROM g UNION ALL SELECT endpoint, 'all', event FROM g),
grid AS (SELECT endpoint, grp FROM (SELECT unnest(['OS', 'DSS', 'PFI']) AS endpoint) CROSS JOIN
         (SELECT unnest(['G1', 'G2', 'G3', 'all']) AS grp))
SELECT grid.endpoint, grid.grp,
       CAST(count(x.event) AS BIGINT) AS subjects,
       CAST(coalesce(sum(x.event), 0) AS BIGINT) AS events,
       CAST(count(x.event) - coalesce(sum(x.event), 0) AS BIGINT) AS censored
FROM grid LEFT JOIN x ON x.endpoint = grid.endpoint AND x.grp = grid.grp
GROUP BY grid.endpoint, grid.grp
"""

CENSORED_AT_60 = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
)
SELECT SAMPLE_ID, CASE WHEN OSTime > 60 THEN 60.0 ELSE OSTime END AS time,
       CASE WHEN OSTime > 60 THEN 0 ELSE OS END AS event
FROM p WHERE OSTime IS NOT NULL AND NOT isnan(OSTime) AND OS IS NOT NULL
"""

MEDIAN_SURVIVAL_BY_GRADE = _GRADED.replace(
    "CASE WHEN OSTime > 60 THEN 60.0 ELSE OSTime END AS time", "OSTime AS time"
).replace("CASE WHEN OSTime > 60 THEN 0 ELSE OS END AS event", "OS AS event") + """
, et AS (SELECT grp, time, count(*) AS n, sum(event) AS d FROM g GROUP BY grp, time),
rs AS (SELECT *, sum(n) OVER (PARTITION BY grp ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n_risk FROM et),
km AS (SELECT *, product(1 - d / n_risk) OVER (PARTITION BY grp ORDER BY time ROWS UNBOUNDED PRECEDING) AS s FROM rs)
SELECT grp, CAST(sum(n) AS BIGINT) AS subjects, CAST(sum(d) AS BIGINT) AS events,
       min(CASE WHEN s <= 0.5 + 1e-12 THEN time END) AS median_months
FROM km GROUP BY grp
"""

# Upper chi-square tail Q(a, x/2) with a = df/2, as one minus the lower series
# sum_k exp((a + k) ln z - z - lgamma(a + k + 1)), z = x/2 (400 terms; 0 beyond x = 200).
_CHI2_TAIL = """(CASE WHEN {x} IS NULL THEN NULL WHEN {x} <= 0 THEN 1.0 WHEN {x} > 200 THEN 0.0
  ELSE greatest(0.0, 1 - (SELECT sum(exp(({a} + k) * ln({x} / 2) - {x} / 2 - lgamma({a} + k + 1))) FROM range(400) r(k))) END)"""

LOGRANK_ONE_VS_REST = _GRADED + """
, x AS (
  SELECT t.target, g.time, g.event,
         CASE WHEN (t.target = 'G1' AND g.grade = 'G1') OR (t.target = 'G3' AND g.grade IN ('G3', 'G2-G3')) THEN 1 ELSE 0 END AS tg
  FROM g CROSS JOIN (SELECT unnest(['G1', 'G3']) AS target) t
), et AS (
  SELECT target, time, count(*) AS n_all, sum(tg) AS n_t, sum(event) AS d, sum(event * tg) AS d_t FROM x GROUP BY target, time
), rs AS (
  SELECT *, sum(n_all) OVER (PARTITION BY target ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n,
            sum(n_t) OVER (PARTITION BY target ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS nt
  FROM et
), agg AS (
  SELECT target, sum(d_t) AS o, sum(d * nt / n) AS e,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (nt / n) * (1 - nt / n) ELSE 0 END) AS v
  FROM rs WHERE d > 0 GROUP BY target
), s AS (SELECT target, o, e, v, CASE WHEN v > 0 THEN (o - e) * (o - e) / v END AS statistic FROM agg)
SELECT target, CAST(o AS BIGINT) AS observed, e AS expected, v AS variance, statistic,
       """ + _CHI2_TAIL.format(x="statistic", a="0.5") + """ AS p_value
FROM s
"""

PAIRWISE_LOGRANK = _GRADED + """
, pairs AS (SELECT * FROM (VALUES ('G1', 'G2'), ('G1', 'G3'), ('G2', 'G3')) v(group_a, group_b)),
x AS (
  SELECT p.group_a, p.group_b, g.time, g.event, CASE WHEN g.grp = p.group_a THEN 1 ELSE 0 END AS ia
  FROM g JOIN pairs p ON g.grp IN (p.group_a, p.group_b)
), et AS (
  SELECT group_a, group_b, time, count(*) AS n_all, sum(ia) AS n_a, sum(event) AS d, sum(event * ia) AS d_a
  FROM x GROUP BY group_a, group_b, time
), rs AS (
  SELECT *, sum(n_all) OVER (PARTITION BY group_a, group_b ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n,
            sum(n_a) OVER (PARTITION BY group_a, group_b ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS na
  FROM et
), agg AS (
  SELECT group_a, group_b, sum(d_a) - sum(d * na / n) AS z,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (na / n) * (1 - na / n) ELSE 0 END) AS v
  FROM rs WHERE d > 0 GROUP BY group_a, group_b
), s AS (SELECT group_a, group_b, CASE WHEN v > 0 THEN z * z / v END AS statistic FROM agg)
SELECT group_a, group_b, statistic, """ + _CHI2_TAIL.format(x="statistic", a="0.5") + """ AS p_value FROM s
"""

# Omnibus three-group test per endpoint: Z and V for G1 and G2 (G3 dropped), 2 x 2 inverse.
MULTIVARIATE_LOGRANK = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), l AS (
  SELECT 'OS' AS endpoint, OSTime AS t, OS AS e, grade FROM p
  UNION ALL SELECT 'DSS', DSSTime, DSS, grade FROM p
  UNION ALL SELECT 'PFI', PFITime, PFI, grade FROM p
), c AS (
  SELECT endpoint, CASE WHEN t > 60 THEN 60.0 ELSE t END AS time, CASE WHEN t > 60 THEN 0 ELSE e END AS event,
         upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade
  FROM l WHERE t IS NOT NULL AND NOT isnan(t) AND e IS NOT NULL
), g AS (
  SELECT endpoint, time, event, CASE WHEN grade = 'G1' THEN 1 WHEN grade IN ('G1-G2', 'G2') THEN 2 ELSE 3 END AS k
  FROM c WHERE grade IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
), et AS (
  SELECT endpoint, time, count(*) AS c, sum(event) AS d,
         count(CASE WHEN k = 1 THEN 1 END) AS c1, count(CASE WHEN k = 2 THEN 1 END) AS c2,
         sum(CASE WHEN k = 1 THEN event ELSE 0 END) AS d1, sum(CASE WHEN k = 2 THEN event ELSE 0 END) AS d2
  FROM g GROUP BY endpoint, time
), rs AS (
  SELECT *, sum(c) OVER w AS n, sum(c1) OVER w AS n1, sum(c2) OVER w AS n2
  FROM et WINDOW w AS (PARTITION BY endpoint ORDER BY time DESC ROWS UNBOUNDED PRECEDING)
), agg AS (
  SELECT endpoint, sum(d1 - d * n1 / n) AS z1, sum(d2 - d * n2 / n) AS z2,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (n1 / n) * (1 - n1 / n) ELSE 0 END) AS a,
         sum(CASE WHEN n > 1 THEN -d * (n - d) / (n - 1) * (n1 / n) * (n2 / n) ELSE 0 END) AS b,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (n2 / n) * (1 - n2 / n) ELSE 0 END) AS cc
  FROM rs WHERE d > 0 GROUP BY endpoint
), groups AS (SELECT endpoint, count(DISTINCT k) AS groups FROM g GROUP BY endpoint),
s AS (
  SELECT agg.endpoint, groups.groups,
         CASE WHEN a * cc - b * b > 1e-12 * (a + cc) * (a + cc) THEN (cc * z1 * z1 - 2 * b * z1 * z2 + a * z2 * z2) / (a * cc - b * b)
              WHEN a + cc > 0 THEN (a * z1 * z1 + 2 * b * z1 * z2 + cc * z2 * z2) / ((a + cc) * (a + cc)) END AS statistic
  FROM agg JOIN groups USING (endpoint)
)
SELECT endpoint, CAST(groups AS INTEGER) AS groups, statistic, CAST(groups - 1 AS INTEGER) AS df,
       """ + _CHI2_TAIL.format(x="statistic", a="((groups - 1) / 2.0)") + """ AS p_value
FROM s
"""

WHO_VS_REPORTED = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), c AS (
  SELECT upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade,
         CASE WHEN isnan(lepidic_per) THEN NULL ELSE lepidic_per END AS lep,
         CASE WHEN isnan(acinar_per) THEN NULL ELSE acinar_per END AS aci,
         CASE WHEN isnan(papillary_per) THEN NULL ELSE papillary_per END AS pap,
         CASE WHEN isnan(micropapillary_per) THEN NULL ELSE micropapillary_per END AS mic,
         CASE WHEN isnan(solid_per) THEN NULL ELSE solid_per END AS sol
  FROM p
), g AS (
  SELECT CASE WHEN grade = 'G1' THEN 'G1' WHEN grade IN ('G1-G2', 'G2') THEN 'G2' ELSE 'G3' END AS reported,
         CASE WHEN coalesce(mic + sol >= 0.2, false) THEN 'G3' WHEN coalesce(lep > aci AND lep > pap, false) THEN 'G1' ELSE 'G2' END AS derived
  FROM c WHERE grade IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
), grid AS (SELECT r.x AS reported, d.x AS derived FROM (SELECT unnest(['G1', 'G2', 'G3']) AS x) r CROSS JOIN (SELECT unnest(['G1', 'G2', 'G3']) AS x) d)
SELECT grid.reported, grid.derived, CAST(count(g.reported) AS BIGINT) AS subjects,
       count(g.reported) / (SELECT count(*) FROM g) AS share
FROM grid LEFT JOIN g ON g.reported = grid.reported AND g.derived = grid.derived
GROUP BY grid.reported, grid.derived
"""

COHORT_QUALITY_AUDIT = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), c AS (
  SELECT *, regexp_replace(grade, '\\s+', '', 'g') AS g, upper(regexp_replace(grade, '\\s+', '', 'g')) AS gn,
         CASE WHEN isnan(OSTime) THEN NULL ELSE OSTime END AS ost
  FROM p
), k AS (SELECT ['G1', 'G1-G2', 'G2', 'G2-G3', 'G3'] AS known)
SELECT 'repeat' AS "check", CAST((SELECT count(*) - count(DISTINCT SAMPLE_ID) FROM patients) AS BIGINT) AS subjects
UNION ALL SELECT 'os_missing', CAST(count(*) AS BIGINT) FROM c WHERE ost IS NULL OR OS IS NULL
UNION ALL SELECT 'no_followup', CAST(count(*) AS BIGINT) FROM c WHERE ost = 0 AND OS = 0
UNION ALL SELECT 'event_at_zero', CAST(count(*) AS BIGINT) FROM c WHERE ost = 0 AND OS = 1
UNION ALL SELECT 'past_horizon', CAST(count(*) AS BIGINT) FROM c WHERE ost > 60
UNION ALL SELECT 'grade_sentinel', CAST(count(*) AS BIGINT) FROM c WHERE g = '-'
UNION ALL SELECT 'grade_null', CAST(count(*) AS BIGINT) FROM c WHERE grade IS NULL
UNION ALL SELECT 'grade_unknown', CAST(count(*) AS BIGINT) FROM c, k WHERE grade IS NOT NULL AND g <> '-' AND NOT list_contains(known, gn)
UNION ALL SELECT 'grade_not_canonical', CAST(count(*) AS BIGINT) FROM c, k WHERE list_contains(known, gn) AND NOT list_contains(known, grade)
UNION ALL SELECT 'shares_all_null', CAST(count(*) AS BIGINT) FROM c
  WHERE lepidic_per IS NULL AND acinar_per IS NULL AND papillary_per IS NULL AND micropapillary_per IS NULL AND solid_per IS NULL
UNION ALL SELECT 'share_nan', CAST(count(*) AS BIGINT) FROM c
  WHERE isnan(lepidic_per) OR isnan(acinar_per) OR isnan(papillary_per) OR isnan(micropapillary_per) OR isnan(solid_per)
"""

# Concordance of reported and share-derived grade per endpoint, as a pair join.
GRADE_CONCORDANCE_BY_ENDPOINT = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), l AS (
  SELECT 'OS' AS endpoint, OSTime AS t, OS AS e, * FROM p
  UNION ALL SELECT 'DSS', DSSTime, DSS, * FROM p
  UNION ALL SELECT 'PFI', PFITime, PFI, * FROM p
), c AS (
  SELECT endpoint, CASE WHEN t > 60 THEN 60.0 ELSE t END AS time, CASE WHEN t > 60 THEN 0 ELSE e END AS event,
         upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade,
         CASE WHEN isnan(lepidic_per) THEN NULL ELSE lepidic_per END AS lep,
         CASE WHEN isnan(acinar_per) THEN NULL ELSE acinar_per END AS aci,
         CASE WHEN isnan(papillary_per) THEN NULL ELSE papillary_per END AS pap,
         CASE WHEN isnan(micropapillary_per) THEN NULL ELSE micropapillary_per END AS mic,
         CASE WHEN isnan(solid_per) THEN NULL ELSE solid_per END AS sol
  FROM l WHERE t IS NOT NULL AND NOT isnan(t) AND e IS NOT NULL
), r AS (
  SELECT endpoint, 'reported' AS scheme, time, event,
         CASE WHEN grade = 'G1' THEN 1 WHEN grade IN ('G1-G2', 'G2') THEN 2 ELSE 3 END AS risk
  FROM c WHERE grade IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
  UNION ALL
  SELECT endpoint, 'who', time, event,
         CASE WHEN coalesce(mic + sol >= 0.2, false) THEN 3 WHEN coalesce(lep > aci AND lep > pap, false) THEN 1 ELSE 2 END
  FROM c WHERE grade IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
), pairs AS (
  SELECT a.endpoint, a.scheme, a.risk AS ri, b.risk AS rj FROM r a JOIN r b
    ON a.endpoint = b.endpoint AND a.scheme = b.scheme AND a.event = 1 AND (a.time < b.time OR (a.time = b.time AND b.event = 0))
)
SELECT endpoint, scheme, CAST(count(*) AS BIGINT) AS comparable,
       CAST(count(CASE WHEN ri > rj THEN 1 END) AS BIGINT) AS concordant,
       CAST(count(CASE WHEN ri = rj THEN 1 END) AS BIGINT) AS tied_risk,
       (count(CASE WHEN ri > rj THEN 1 END) + 0.5 * count(CASE WHEN ri = rj THEN 1 END)) / count(*) AS c_index
FROM pairs GROUP BY endpoint, scheme
"""

KM_BY_ENDPOINT_GRADE = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), l AS (
  SELECT 'OS' AS endpoint, OSTime AS t, OS AS e, grade FROM p
  UNION ALL SELECT 'DSS', DSSTime, DSS, grade FROM p
  UNION ALL SELECT 'PFI', PFITime, PFI, grade FROM p
), c AS (
  SELECT endpoint, CASE WHEN t > 60 THEN 60.0 ELSE t END AS time, CASE WHEN t > 60 THEN 0 ELSE e END AS event,
         upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade
  FROM l WHERE t IS NOT NULL AND NOT isnan(t) AND e IS NOT NULL
), g AS (
  SELECT endpoint, time, event, CASE WHEN grade = 'G1' THEN 'G1' WHEN grade IN ('G1-G2', 'G2') THEN 'G2' ELSE 'G3' END AS grp
  FROM c WHERE grade IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
), et AS (
  SELECT endpoint, grp, time, count(*) AS n, sum(event) AS d, count(*) - sum(event) AS cz FROM g GROUP BY endpoint, grp, time
), rs AS (
  SELECT *, sum(n) OVER (PARTITION BY endpoint, grp ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n_risk FROM et
)
SELECT endpoint, grp, time, CAST(n_risk AS BIGINT) AS n_risk, CAST(d AS BIGINT) AS n_event, CAST(cz AS BIGINT) AS n_censored,
       product(1 - d / n_risk) OVER (PARTITION BY endpoint, grp ORDER BY time ROWS UNBOUNDED PRECEDING) AS survival
FROM rs
UNION ALL
SELECT endpoint, grp, 0.0, CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1.0
FROM g GROUP BY endpoint, grp HAVING min(time) > 0
"""

_DISTINCT_PATIENTS = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
)
"""

OUTCOME_PRESENT = _DISTINCT_PATIENTS + """
SELECT SAMPLE_ID, OSTime AS time, OS AS event FROM p WHERE OSTime IS NOT NULL AND NOT isnan(OSTime) AND OS IS NOT NULL
"""

OUTCOME_WITH_FOLLOWUP = _DISTINCT_PATIENTS + """
SELECT SAMPLE_ID, OSTime AS time, OS AS event FROM p
WHERE OSTime IS NOT NULL AND NOT isnan(OSTime) AND OS IS NOT NULL AND NOT (OSTime = 0 AND OS = 0)
"""

ENDPOINTS_LONG = _DISTINCT_PATIENTS + """
SELECT SAMPLE_ID, 'OS' AS endpoint, CASE WHEN isnan(OSTime) THEN NULL ELSE OSTime END AS time, OS AS event FROM p
UNION ALL SELECT SAMPLE_ID, 'DSS', CASE WHEN isnan(DSSTime) THEN NULL ELSE DSSTime END, DSS FROM p
UNION ALL SELECT SAMPLE_ID, 'PFI', CASE WHEN isnan(PFITime) THEN NULL ELSE PFITime END, PFI FROM p
"""

KNOWN_GRADES_ONLY = _DISTINCT_PATIENTS + """
SELECT SAMPLE_ID, upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade FROM p
WHERE upper(regexp_replace(grade, '\\s+', '', 'g')) IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
"""

ONE_VS_REST_LABELS = _DISTINCT_PATIENTS + """
, g AS (SELECT SAMPLE_ID, upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade FROM p
        WHERE upper(regexp_replace(grade, '\\s+', '', 'g')) IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3'))
SELECT 'G1' AS target, SAMPLE_ID, CASE WHEN grade = 'G1' THEN 'G1' ELSE 'Rest' END AS grp FROM g
UNION ALL
SELECT 'G3', SAMPLE_ID, CASE WHEN grade IN ('G3', 'G2-G3') THEN 'G3' ELSE 'Rest' END FROM g
"""

ORDINAL_GRADE = _DISTINCT_PATIENTS + """
SELECT SAMPLE_ID, CAST(CASE WHEN g = 'G1' THEN 1 WHEN g IN ('G1-G2', 'G2') THEN 2 ELSE 3 END AS INTEGER) AS score
FROM (SELECT SAMPLE_ID, upper(regexp_replace(grade, '\\s+', '', 'g')) AS g FROM p)
WHERE g IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
"""

KM_BAND_BY_GRADE = _GRADED + """
, et AS (SELECT grp, time, count(*) AS n, sum(event) AS d FROM g GROUP BY grp, time),
rs AS (SELECT *, sum(n) OVER (PARTITION BY grp ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n_risk FROM et),
km AS (
  SELECT grp, time,
         product(1 - d / n_risk) OVER w AS s,
         sum(CASE WHEN n_risk > d THEN d / (n_risk * (n_risk - d)) ELSE 0 END) OVER w AS v
  FROM rs WINDOW w AS (PARTITION BY grp ORDER BY time ROWS UNBOUNDED PRECEDING)
), rows_ AS (
  SELECT grp, time, s, v FROM km
  UNION ALL SELECT grp, 0.0, 1.0, 0.0 FROM g GROUP BY grp HAVING min(time) > 0
)
SELECT grp, time, s AS survival,
       CASE WHEN s >= 1 THEN 1.0 WHEN s <= 0 THEN 0.0 ELSE pow(s, exp(1.959964 * sqrt(v) / abs(ln(s)))) END AS ci_lower,
       CASE WHEN s >= 1 THEN 1.0 WHEN s <= 0 THEN 0.0 ELSE pow(s, exp(-1.959964 * sqrt(v) / abs(ln(s)))) END AS ci_upper
FROM rows_
"""

LOGRANK_BY_ENDPOINT_AND_HORIZON = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), l AS (
  SELECT 'OS' AS endpoint, OSTime AS t, OS AS e, grade FROM p
  UNION ALL SELECT 'DSS', DSSTime, DSS, grade FROM p
  UNION ALL SELECT 'PFI', PFITime, PFI, grade FROM p
), y AS (SELECT unnest([3, 5, 10]) AS years),
c AS (
  SELECT endpoint, years, CASE WHEN t > 12 * years THEN 12.0 * years ELSE t END AS time,
         CASE WHEN t > 12 * years THEN 0 ELSE e END AS event, upper(regexp_replace(grade, '\\s+', '', 'g')) AS grade
  FROM l CROSS JOIN y WHERE t IS NOT NULL AND NOT isnan(t) AND e IS NOT NULL
), g AS (
  SELECT endpoint, years, time, event, CASE WHEN grade = 'G1' THEN 1 WHEN grade IN ('G1-G2', 'G2') THEN 2 ELSE 3 END AS k
  FROM c WHERE grade IN ('G1', 'G1-G2', 'G2', 'G2-G3', 'G3')
), et AS (
  SELECT endpoint, years, time, count(*) AS c, sum(event) AS d,
         count(CASE WHEN k = 1 THEN 1 END) AS c1, count(CASE WHEN k = 2 THEN 1 END) AS c2,
         sum(CASE WHEN k = 1 THEN event ELSE 0 END) AS d1, sum(CASE WHEN k = 2 THEN event ELSE 0 END) AS d2
  FROM g GROUP BY endpoint, years, time
), rs AS (
  SELECT *, sum(c) OVER w AS n, sum(c1) OVER w AS n1, sum(c2) OVER w AS n2
  FROM et WINDOW w AS (PARTITION BY endpoint, years ORDER BY time DESC ROWS UNBOUNDED PRECEDING)
), agg AS (
  SELECT endpoint, years, sum(d1 - d * n1 / n) AS z1, sum(d2 - d * n2 / n) AS z2,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (n1 / n) * (1 - n1 / n) ELSE 0 END) AS a,
         sum(CASE WHEN n > 1 THEN -d * (n - d) / (n - 1) * (n1 / n) * (n2 / n) ELSE 0 END) AS b,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (n2 / n) * (1 - n2 / n) ELSE 0 END) AS cc
  FROM rs WHERE d > 0 GROUP BY endpoint, years
), sizes AS (
  SELECT endpoint, years, count(*) AS subjects, sum(event) AS events, count(DISTINCT k) AS groups FROM g GROUP BY endpoint, years
), s AS (
  SELECT sizes.*,
         CASE WHEN groups < 2 THEN NULL
              WHEN a * cc - b * b > 1e-12 * (a + cc) * (a + cc) THEN (cc * z1 * z1 - 2 * b * z1 * z2 + a * z2 * z2) / (a * cc - b * b)
              WHEN a + cc > 0 THEN (a * z1 * z1 + 2 * b * z1 * z2 + cc * z2 * z2) / ((a + cc) * (a + cc)) END AS statistic
  FROM sizes LEFT JOIN agg USING (endpoint, years)
)
SELECT endpoint, CAST(years AS INTEGER) AS years, CAST(subjects AS BIGINT) AS subjects, CAST(events AS BIGINT) AS events,
       statistic, CAST(groups - 1 AS INTEGER) AS df,
       """ + _CHI2_TAIL.format(x="statistic", a="((groups - 1) / 2.0)") + """ AS p_value
FROM s
"""

# Summary of the reported-grade comparison: counts and S(60) per group, omnibus log-rank and
# grade concordance (pair join) repeated on every row.
GRADE_REPORT_SUMMARY = _GRADED + """
, et AS (SELECT grp, time, count(*) AS n, sum(event) AS d FROM g GROUP BY grp, time),
rs AS (SELECT *, sum(n) OVER (PARTITION BY grp ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n_risk FROM et),
surv AS (SELECT grp, product(1 - d / n_risk) AS s FROM rs WHERE time <= 60 GROUP BY grp),
cnt AS (SELECT grp, count(*) AS subjects, sum(event) AS events FROM g GROUP BY grp),
pt AS (
  SELECT time, count(*) AS c, sum(event) AS d,
         count(CASE WHEN grp = 'G1' THEN 1 END) AS c1, count(CASE WHEN grp = 'G2' THEN 1 END) AS c2,
         sum(CASE WHEN grp = 'G1' THEN event ELSE 0 END) AS d1, sum(CASE WHEN grp = 'G2' THEN event ELSE 0 END) AS d2
  FROM g GROUP BY time
), prs AS (
  SELECT *, sum(c) OVER w AS n, sum(c1) OVER w AS n1, sum(c2) OVER w AS n2
  FROM pt WINDOW w AS (ORDER BY time DESC ROWS UNBOUNDED PRECEDING)
), lr AS (
  SELECT sum(d1 - d * n1 / n) AS z1, sum(d2 - d * n2 / n) AS z2,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (n1 / n) * (1 - n1 / n) ELSE 0 END) AS a,
         sum(CASE WHEN n > 1 THEN -d * (n - d) / (n - 1) * (n1 / n) * (n2 / n) ELSE 0 END) AS b,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (n2 / n) * (1 - n2 / n) ELSE 0 END) AS cc
  FROM prs WHERE d > 0
), present AS (SELECT count(DISTINCT grp) AS groups FROM g),
stat AS (
  SELECT groups,
         CASE WHEN groups < 2 THEN NULL
              WHEN a * cc - b * b > 1e-12 * (a + cc) * (a + cc) THEN (cc * z1 * z1 - 2 * b * z1 * z2 + a * z2 * z2) / (a * cc - b * b)
              WHEN a + cc > 0 THEN (a * z1 * z1 + 2 * b * z1 * z2 + cc * z2 * z2) / ((a + cc) * (a + cc)) END AS statistic
  FROM lr, present
), r AS (SELECT time, event, CASE grp WHEN 'G1' THEN 1 WHEN 'G2' THEN 2 ELSE 3 END AS risk FROM g),
ci AS (
  SELECT (count(CASE WHEN a.risk > b.risk THEN 1 END) + 0.5 * count(CASE WHEN a.risk = b.risk THEN 1 END)) / count(*) AS c_index
  FROM r a JOIN r b ON a.event = 1 AND (a.time < b.time OR (a.time = b.time AND b.event = 0))
), grid AS (SELECT unnest(['G1', 'G2', 'G3']) AS grp)
SELECT grid.grp AS grade, CAST(coalesce(subjects, 0) AS BIGINT) AS subjects, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(coalesce(subjects - events, 0) AS BIGINT) AS censored, s AS survival_60,
       stat.statistic AS logrank_statistic, CAST(stat.groups - 1 AS INTEGER) AS logrank_df,
       """ + _CHI2_TAIL.format(x="stat.statistic", a="((stat.groups - 1) / 2.0)") + """ AS logrank_p,
       ci.c_index
FROM grid LEFT JOIN cnt USING (grp) LEFT JOIN surv USING (grp) CROSS JOIN stat CROSS JOIN ci
"""

_TWO_GROUP_REPORT = _GRADED + """
, x AS (SELECT time, event, CASE WHEN {is_target} THEN '{target}' ELSE 'Rest' END AS side FROM g),
et AS (SELECT side, time, count(*) AS n, sum(event) AS d FROM x GROUP BY side, time),
rs AS (SELECT *, sum(n) OVER (PARTITION BY side ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n_risk FROM et),
surv AS (SELECT side, product(1 - d / n_risk) AS s FROM rs WHERE time <= 60 GROUP BY side),
cnt AS (SELECT side, count(*) AS subjects, sum(event) AS events FROM x GROUP BY side),
pt AS (SELECT time, count(*) AS c, sum(event) AS d, count(CASE WHEN side = '{target}' THEN 1 END) AS ct,
              sum(CASE WHEN side = '{target}' THEN event ELSE 0 END) AS dt FROM x GROUP BY time),
prs AS (SELECT *, sum(c) OVER w AS n, sum(ct) OVER w AS nt FROM pt WINDOW w AS (ORDER BY time DESC ROWS UNBOUNDED PRECEDING)),
lr AS (SELECT sum(dt - d * nt / n) AS z, sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (nt / n) * (1 - nt / n) ELSE 0 END) AS v
       FROM prs WHERE d > 0),
stat AS (SELECT CASE WHEN v > 0 AND (SELECT count(DISTINCT side) FROM x) = 2 THEN z * z / v END AS statistic FROM lr),
r AS (SELECT time, event, CASE WHEN side = '{target}' THEN {target_risk} ELSE {rest_risk} END AS risk FROM x),
ci AS (
  SELECT CASE WHEN count(*) > 0 THEN (count(CASE WHEN a.risk > b.risk THEN 1 END) + 0.5 * count(CASE WHEN a.risk = b.risk THEN 1 END)) / count(*) END AS c_index
  FROM r a JOIN r b ON a.event = 1 AND (a.time < b.time OR (a.time = b.time AND b.event = 0))
), grid AS (SELECT unnest(['{target}', 'Rest']) AS side)
SELECT grid.side AS grp, CAST(coalesce(subjects, 0) AS BIGINT) AS subjects, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(coalesce(subjects - events, 0) AS BIGINT) AS censored, s AS survival_60,
       stat.statistic AS logrank_statistic, """ + _CHI2_TAIL.format(x="stat.statistic", a="0.5") + """ AS logrank_p, ci.c_index
FROM grid LEFT JOIN cnt USING (side) LEFT JOIN surv USING (side) CROSS JOIN stat CROSS JOIN ci
"""

G1_VS_REST_SUMMARY = _TWO_GROUP_REPORT.format(is_target="grade = 'G1'", target="G1", target_risk=1, rest_risk=2)
G3_VS_REST_SUMMARY = _TWO_GROUP_REPORT.format(is_target="grade IN ('G3', 'G2-G3')", target="G3", target_risk=2, rest_risk=1)

_WHO_GROUPS = """
, gw AS (
  SELECT time, event,
         CASE WHEN coalesce(CASE WHEN isnan(micropapillary_per) THEN NULL ELSE micropapillary_per END
                            + CASE WHEN isnan(solid_per) THEN NULL ELSE solid_per END >= 0.2, false) THEN 'G3'
              WHEN coalesce(CASE WHEN isnan(lepidic_per) THEN NULL ELSE lepidic_per END > CASE WHEN isnan(acinar_per) THEN NULL ELSE acinar_per END
                            AND CASE WHEN isnan(lepidic_per) THEN NULL ELSE lepidic_per END > CASE WHEN isnan(papillary_per) THEN NULL ELSE papillary_per END, false) THEN 'G1'
              ELSE 'G2' END AS grp
  FROM g
)
"""

# The same summary with grades derived from growth-pattern shares (on subjects with a reported grade).
WHO_GRADE_REPORT_SUMMARY = _GRADED + _WHO_GROUPS + GRADE_REPORT_SUMMARY[len(_GRADED):].replace(" FROM g ", " FROM gw ").replace(" FROM g)", " FROM gw)")


THRESHOLD_REPORT_AT_MEDIAN = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SAMPLE_ID) AS rn FROM patients) WHERE rn = 1
), cohort AS (
  SELECT SAMPLE_ID, CASE WHEN OSTime > 60 THEN 60.0 ELSE OSTime END AS time, CASE WHEN OSTime > 60 THEN 0 ELSE OS END AS event
  FROM p WHERE OSTime IS NOT NULL AND NOT isnan(OSTime) AND OS IS NOT NULL AND NOT (OSTime = 0 AND OS = 0)
), sc AS (
  SELECT SAMPLE_ID, avg(CASE WHEN isnan(TILs) THEN NULL ELSE TILs END) AS score
  FROM (SELECT DISTINCT tile_id, SAMPLE_ID, TILs FROM tiles) GROUP BY SAMPLE_ID
), s AS (SELECT c.time, c.event, sc.score FROM cohort c JOIN sc USING (SAMPLE_ID) WHERE sc.score IS NOT NULL),
cut AS (SELECT quantile_cont(score, 0.5) AS cutoff FROM s),
x AS (SELECT time, event, CASE WHEN score >= cutoff THEN 'High' ELSE 'Low' END AS side FROM s, cut),
et AS (SELECT side, time, count(*) AS n, sum(event) AS d FROM x GROUP BY side, time),
rs AS (SELECT *, sum(n) OVER (PARTITION BY side ORDER BY time DESC ROWS UNBOUNDED PRECEDING) AS n_risk FROM et),
surv AS (SELECT side, product(1 - d / n_risk) AS s60 FROM rs WHERE time <= 60 GROUP BY side),
cnt AS (SELECT side, count(*) AS subjects, sum(event) AS events FROM x GROUP BY side),
pt AS (SELECT time, count(*) AS c, sum(event) AS d, count(CASE WHEN side = 'High' THEN 1 END) AS ch,
              sum(CASE WHEN side = 'High' THEN event ELSE 0 END) AS dh FROM x GROUP BY time),
prs AS (SELECT *, sum(c) OVER w AS n, sum(ch) OVER w AS nh FROM pt WINDOW w AS (ORDER BY time DESC ROWS UNBOUNDED PRECEDING)),
lr AS (SELECT sum(dh - d * nh / n) AS z, sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (nh / n) * (1 - nh / n) ELSE 0 END) AS v
       FROM prs WHERE d > 0),
stat AS (SELECT CASE WHEN v > 0 AND (SELECT count(DISTINCT side) FROM x) = 2 THEN z * z / v END AS statistic FROM lr),
grid AS (SELECT unnest(['High', 'Low']) AS side)
SELECT grid.side AS risk_group, cut.cutoff, CAST(coalesce(subjects, 0) AS BIGINT) AS subjects,
       CAST(coalesce(events, 0) AS BIGINT) AS events, s60 AS survival_60, stat.statistic,
       """ + _CHI2_TAIL.format(x="stat.statistic", a="0.5") + """ AS p_value
FROM grid LEFT JOIN cnt USING (side) LEFT JOIN surv USING (side) CROSS JOIN stat CROSS JOIN cut
"""
