"""DuckDB statements that state what the deterministic jobs return.

Each constant is one SELECT over the tables registered as views under their
names (``hotel_listings``, ``labelled_pairs``, ``feed_lines``,
``geocode_responses``, ``tree_nodes``). The tests run them and compare with
the Spark jobs. They are written for clarity, not speed, and route pairs
through the tree with a recursive query, so they hold for any node table.
"""

from __future__ import annotations

# Hotel-type words dropped from cleaned names.
_STOP = "'HOTEL', 'RESORT', 'SPA', 'CASA', 'HOSTEL', 'GUESTHOUSE', 'ROOMS', 'CLUB', 'MOTEL', 'HOUSE', 'LODGE', 'HTEL', 'HOTELS', ''"


def _remove_stop_words(n: str) -> str:
    return (
        "coalesce(array_to_string(list_filter(string_split(upper(regexp_replace(regexp_replace("
        f"coalesce({n}, ''), '[\\x{{80}}-\\x{{FF}}]', '', 'g'), '[^a-zA-Z ]', ' ', 'g')), ' '), "
        f"lambda t: t NOT IN ({_STOP})), ' '), '')"
    )


def _clean_name(n: str, c: str) -> str:
    city = f"coalesce({c}, '')"
    return (
        f"list_reduce(CASE WHEN regexp_full_match({city}, ' +') THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({city}, ' '), ' ') END, "
        "lambda acc, w: regexp_replace(acc, upper(translate(w, '()', '')), ' ', 'g'), "
        f"{_remove_stop_words(n)})"
    )


def _clean_city(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '[\\x{{80}}-\\x{{FF}}]', '', 'g')"


def _name_dist(a: str, b: str) -> str:
    return (
        f"CASE WHEN greatest(length({a}), length({b})) = 0 THEN 1.0 "
        f"ELSE levenshtein({a}, {b}) / greatest(length({a}), length({b})) END"
    )


def _geo(alat: str, along: str, blat: str, blong: str) -> str:
    return f"sqrt(({alat} - {blat}) * ({alat} - {blat}) + ({along} - {blong}) * ({along} - {blong}))"


_LATEST_FIRST = (
    "exported_at DESC, ingested_at DESC, deleted DESC, partner DESC NULLS LAST, hotel_name DESC NULLS LAST, "
    "country DESC NULLS LAST, city_name DESC NULLS LAST, rank DESC NULLS LAST, lat DESC NULLS LAST, "
    "long DESC NULLS LAST"
)

_CURRENT = f"""current AS (
  SELECT listing_id, partner, hotel_name, country, city_name, rank, lat, long, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY {_LATEST_FIRST}) AS rn
        FROM hotel_listings)
  WHERE rn = 1 AND NOT deleted)"""

_CLEAN_PAIRS = f"""one_pair AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pair_id) AS rn FROM labelled_pairs) WHERE rn = 1),
clean_pairs AS (
  SELECT pair_id,
         {_clean_name('a_hotel_name', 'a_city_name')} AS a_name, a_country, {_clean_city('a_city_name')} AS a_city,
         a_rank, a_lat, a_long,
         {_clean_name('b_hotel_name', 'b_city_name')} AS b_name, b_country, {_clean_city('b_city_name')} AS b_city,
         b_rank, b_lat, b_long
  FROM one_pair)"""

_TRAINING = f"""{_CLEAN_PAIRS},
usable AS (SELECT * FROM clean_pairs WHERE a_rank IS NOT NULL AND b_rank IS NOT NULL),
examples AS (
  SELECT pair_id AS a_pair_id, pair_id AS b_pair_id, 1 AS label,
         a_name, a_lat, a_long, a_rank, b_name, b_lat, b_long, b_rank FROM usable
  UNION ALL
  SELECT x.pair_id, y.pair_id, 0, x.a_name, x.a_lat, x.a_long, x.a_rank, y.b_name, y.a_lat, y.b_long, y.b_rank
  FROM usable x JOIN usable y ON x.a_country = y.b_country AND x.pair_id <> y.pair_id AND y.b_name <> ''),
training AS (
  SELECT a_pair_id, b_pair_id, label,
         {_name_dist('a_name', 'b_name')} AS name_dist,
         {_geo('a_lat', 'a_long', 'b_lat', 'b_long')} AS geo_dist,
         abs(a_rank - b_rank) AS rank_dist
  FROM examples)"""

_SPLIT = f"""{_TRAINING},
split AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || a_pair_id || ':' || b_pair_id), 1, 8))::BIGINT % 10 < 7
                 THEN 'train' ELSE 'test' END AS part
  FROM training)"""


_FEATURE = "(CASE t.split.feature_index WHEN 0 THEN name_dist WHEN 1 THEN geo_dist ELSE rank_dist END)"
_LEFT = (
    f"CASE WHEN t.split.num_categories = -1 THEN {_FEATURE} <= t.split.left_categories_or_threshold[1] "
    f"ELSE list_contains(t.split.left_categories_or_threshold, {_FEATURE}) END"
)
_INNER = "t.split IS NOT NULL AND t.left_child >= 0"


def route(source: str, key: str) -> str:
    """CTEs ``walk`` and ``routed``: rows of ``source`` walked from node 0 to a leaf."""
    return f"""walk AS (
  SELECT {key}, name_dist, geo_dist, rank_dist, 0 AS node FROM {source}
  UNION ALL
  SELECT {key}, name_dist, geo_dist, rank_dist, CASE WHEN {_LEFT} THEN t.left_child ELSE t.right_child END
  FROM walk JOIN tree_nodes t ON t.id = walk.node
  WHERE {_INNER}),
routed AS (
  SELECT {key}, w.node AS leaf, t.prediction FROM walk w JOIN tree_nodes t ON t.id = w.node WHERE NOT ({_INNER}))"""


_CANDIDATES = f"""{_CURRENT},
prepared AS (
  SELECT listing_id, partner, country, {_clean_name('hotel_name', 'city_name')} AS name, rank, lat, long
  FROM current WHERE rank IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL),
cand AS (
  SELECT a.listing_id AS id_a, b.listing_id AS id_b, a.country,
         {_name_dist('a.name', 'b.name')} AS name_dist,
         {_geo('a.lat', 'a.long', 'b.lat', 'b.long')} AS geo_dist,
         abs(a.rank - b.rank) AS rank_dist
  FROM prepared a JOIN prepared b ON a.country = b.country AND a.partner = 'p1' AND b.partner = 'p2')"""

_MATCHES = f"""{_CANDIDATES},
{route('cand', 'id_a, id_b')},
matches AS (SELECT id_a, id_b FROM routed WHERE prediction = 1.0)"""


CURRENT_LISTINGS = f"WITH {_CURRENT} SELECT * FROM current"

LISTINGS_AS_OF = f"""SELECT listing_id, partner, hotel_name, country, city_name, rank, lat, long, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY {_LATEST_FIRST}) AS rn
      FROM hotel_listings WHERE ingested_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
WHERE rn = 1 AND NOT deleted"""

DISTINCT_LISTING_VERSIONS = """SELECT listing_id, partner, hotel_name, country, city_name, rank, lat, long, exported_at,
       min(ingested_at) AS ingested_at, deleted
FROM hotel_listings
GROUP BY listing_id, partner, hotel_name, country, city_name, rank, lat, long, exported_at, deleted"""

LATE_LISTING_REPORT = """WITH d AS (SELECT DISTINCT * FROM hotel_listings),
r AS (SELECT partner, CAST(timezone('UTC', exported_at) AS DATE) AS export_day,
             (epoch_us(ingested_at) - epoch_us(exported_at)) / 3600000000.0 AS delay FROM d)
SELECT partner, export_day, count(*) FILTER (WHERE delay > 24) AS late_rows, count(*) AS all_rows,
       max(delay) FILTER (WHERE delay > 24) AS max_delay_hours
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE delay > 24) > 0"""

CLEAN_LISTINGS = f"""WITH {_CURRENT}
SELECT listing_id, partner, country, {_clean_name('hotel_name', 'city_name')} AS clean_name,
       {_clean_city('city_name')} AS clean_city FROM current"""

STRIP_LATIN1 = f"""WITH {_CURRENT}
SELECT listing_id, regexp_replace(hotel_name, '[\\x{{80}}-\\x{{FF}}]', '', 'g') AS name,
       regexp_replace(city_name, '[\\x{{80}}-\\x{{FF}}]', '', 'g') AS city FROM current"""

REMOVE_STOP_WORDS = f"WITH {_CURRENT} SELECT listing_id, {_remove_stop_words('hotel_name')} AS name FROM current"

EMPTY_CLEAN_NAMES = f"""WITH {_CURRENT},
c AS (SELECT listing_id, partner, country, hotel_name, {_clean_name('hotel_name', 'city_name')} AS clean_name FROM current)
SELECT * FROM c WHERE regexp_full_match(clean_name, ' *')"""

CLEAN_LABELLED_PAIRS = f"WITH {_CLEAN_PAIRS} SELECT * FROM clean_pairs"

SPLIT_PAIR_SIDES = """WITH one_pair AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pair_id) AS rn FROM labelled_pairs) WHERE rn = 1)
SELECT pair_id, 'a' AS side, a_listing_id AS listing_id, a_hotel_name AS hotel_name, a_country AS country,
       a_city_name AS city_name, a_rank AS rank, a_lat AS lat, a_long AS long FROM one_pair
UNION ALL
SELECT pair_id, 'b', b_listing_id, b_hotel_name, b_country, b_city_name, b_rank, b_lat, b_long FROM one_pair"""

INDEX_PAIRS = f"""WITH {_CLEAN_PAIRS}
SELECT pair_id, a_name, row_number() OVER (ORDER BY a_name COLLATE "C", pair_id) - 1 AS idx FROM clean_pairs"""

NAME_DISTANCE = f"""WITH {_CLEAN_PAIRS}
SELECT pair_id, levenshtein(a_name, b_name) AS edits, {_name_dist('a_name', 'b_name')} AS name_dist FROM clean_pairs"""

GEO_DISTANCE = f"""SELECT DISTINCT pair_id, {_geo('a_lat', 'a_long', 'b_lat', 'b_long')} AS geo_dist FROM labelled_pairs"""

RANK_DISTANCE = "SELECT DISTINCT pair_id, abs(a_rank - b_rank) AS rank_dist FROM labelled_pairs"

NEGATIVE_PAIRS = f"""WITH {_CLEAN_PAIRS}
SELECT x.pair_id AS a_pair_id, y.pair_id AS b_pair_id, 0 AS label,
       x.a_name, x.a_country, x.a_city, x.a_rank, x.a_lat, x.a_long,
       y.b_name, y.b_country, y.b_city, y.b_rank, y.a_lat AS b_lat, y.b_long
FROM clean_pairs x JOIN clean_pairs y ON x.a_country = y.b_country AND x.pair_id <> y.pair_id AND y.b_name <> ''"""

TRAINING_SET = f"WITH {_TRAINING} SELECT * FROM training"

TRAIN_TEST_SPLIT = f"WITH {_SPLIT} SELECT * FROM split"

CLASS_BALANCE = f"""WITH {_TRAINING}
SELECT label, count(*) AS pairs, count(*) / sum(count(*)) OVER () AS share FROM training GROUP BY label"""

FEATURE_SUMMARY = f"""WITH {_TRAINING}
SELECT label, feature, count(*) AS pairs, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT label, 'name_dist' AS feature, name_dist AS v FROM training
      UNION ALL SELECT label, 'geo_dist', geo_dist FROM training
      UNION ALL SELECT label, 'rank_dist', rank_dist FROM training)
GROUP BY label, feature"""

BUCKET_RANK_FEATURES = f"""WITH {_TRAINING}
SELECT a_pair_id, b_pair_id, label, name_dist, geo_dist, CAST(least(floor(rank_dist), 5) AS DOUBLE) AS rank_cat
FROM training"""

SCORE_PAIRS_FIXED_TREE = f"""WITH RECURSIVE {_TRAINING},
{route('training', 'a_pair_id, b_pair_id, label')}
SELECT a_pair_id, b_pair_id, label, prediction FROM routed"""

TEST_ERROR = f"""WITH RECURSIVE {_SPLIT},
test AS (SELECT * FROM split WHERE part = 'test'),
{route('test', 'a_pair_id, b_pair_id, label')}
SELECT count(*) AS test_pairs, count(*) FILTER (WHERE prediction <> label) AS errors,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction <> label) / count(*) END AS test_error
FROM routed"""

CONFUSION_COUNTS = f"""WITH RECURSIVE {_SPLIT},
test AS (SELECT * FROM split WHERE part = 'test'),
{route('test', 'a_pair_id, b_pair_id, label')},
grid AS (SELECT * FROM (VALUES (0, 0.0::DOUBLE), (0, 1.0::DOUBLE), (1, 0.0::DOUBLE), (1, 1.0::DOUBLE)) g(label, prediction))
SELECT g.label, g.prediction, count(r.label) AS pairs
FROM grid g LEFT JOIN routed r ON r.label = g.label AND r.prediction = g.prediction
GROUP BY g.label, g.prediction"""

PR_CURVE = f"""WITH RECURSIVE {_SPLIT},
test AS (SELECT * FROM split WHERE part = 'test'),
{route('test', 'a_pair_id, b_pair_id, label')},
per AS (SELECT prediction AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label <> 1) AS neg FROM routed GROUP BY prediction),
pts AS (SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
               sum(pos) OVER () AS p, row_number() OVER (ORDER BY threshold DESC) AS point FROM per)
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS recall, 1.0 AS precision
UNION ALL
SELECT point, threshold, CASE WHEN p > 0 THEN tp / p ELSE 0.0 END, tp / (tp + fp) FROM pts"""

BLOCK_CANDIDATES = f"WITH {_CANDIDATES} SELECT id_a, id_b, country FROM cand"

CANDIDATE_FEATURES = f"WITH {_CANDIDATES} SELECT id_a, id_b, name_dist, geo_dist, rank_dist FROM cand"

BLOCK_PAIR_COUNTS = f"""WITH {_CURRENT},
c AS (SELECT country, count(*) FILTER (WHERE partner = 'p1') AS n_a, count(*) FILTER (WHERE partner = 'p2') AS n_b
      FROM current WHERE rank IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL AND country IS NOT NULL
      GROUP BY country)
SELECT country, n_a, n_b, n_a * n_b AS pairs,
       CASE WHEN sum(n_a * n_b) OVER () = 0 THEN 0.0 ELSE n_a * n_b / sum(n_a * n_b) OVER () END AS share FROM c"""

LINK_LISTINGS_FIXED_TREE = f"WITH RECURSIVE {_MATCHES} SELECT * FROM matches"

SORT_MATCHES = f"WITH RECURSIVE {_MATCHES} SELECT id_a, id_b, row_number() OVER (ORDER BY id_a, id_b) AS seq FROM matches"

WRITE_MATCHES = f"WITH RECURSIVE {_MATCHES} SELECT id_a || ',' || id_b AS line FROM matches"

MATCH_EXPLANATIONS_LEAVES = f"""WITH RECURSIVE {_CANDIDATES},
{route('cand', 'id_a, id_b')}
SELECT id_a, id_b, leaf AS leaf_id FROM routed WHERE prediction = 1.0"""

BEST_MATCH_PER_LISTING = f"""WITH RECURSIVE {_CANDIDATES},
{route('cand', 'id_a, id_b')},
m AS (SELECT c.* FROM cand c JOIN routed r USING (id_a, id_b) WHERE r.prediction = 1.0)
SELECT id_a, arg_min(id_b, (name_dist, geo_dist, rank_dist, id_b)) AS id_b,
       arg_min(name_dist, (name_dist, geo_dist, rank_dist, id_b)) AS name_dist,
       arg_min(geo_dist, (name_dist, geo_dist, rank_dist, id_b)) AS geo_dist, count(*) AS matches
FROM m GROUP BY id_a"""

MUTUAL_BEST_MATCHES = f"""WITH RECURSIVE {_CANDIDATES},
{route('cand', 'id_a, id_b')},
m AS (SELECT c.* FROM cand c JOIN routed r USING (id_a, id_b) WHERE r.prediction = 1.0),
ba AS (SELECT id_a, arg_min(id_b, (name_dist, geo_dist, rank_dist, id_b)) AS id_b FROM m GROUP BY id_a),
bb AS (SELECT id_b, arg_min(id_a, (name_dist, geo_dist, rank_dist, id_a)) AS id_a FROM m GROUP BY id_b)
SELECT id_a, id_b FROM ba JOIN bb USING (id_a, id_b)"""

UNMATCHED_LISTINGS = f"""WITH RECURSIVE {_MATCHES},
matched AS (SELECT id_a AS listing_id FROM matches UNION SELECT id_b FROM matches),
blocks AS (SELECT DISTINCT partner, country FROM prepared WHERE country IS NOT NULL)
SELECT c.listing_id, c.partner, c.country,
       CASE WHEN c.rank IS NULL OR c.lat IS NULL OR c.long IS NULL THEN 'not_linkable'
            WHEN NOT EXISTS (SELECT 1 FROM blocks b WHERE b.country = c.country
                             AND b.partner = CASE c.partner WHEN 'p1' THEN 'p2' ELSE 'p1' END) THEN 'no_candidate'
            ELSE 'no_match' END AS reason
FROM current c WHERE c.listing_id NOT IN (SELECT listing_id FROM matched)"""

DEDUPE_PARTNER_LISTINGS = f"""WITH RECURSIVE {_CURRENT},
prepared AS (
  SELECT listing_id, partner, country, {_clean_name('hotel_name', 'city_name')} AS name, rank, lat, long
  FROM current WHERE rank IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL AND country IS NOT NULL),
cand AS (
  SELECT a.partner, a.listing_id AS id_low, b.listing_id AS id_high,
         {_name_dist('a.name', 'b.name')} AS name_dist,
         {_geo('a.lat', 'a.long', 'b.lat', 'b.long')} AS geo_dist, abs(a.rank - b.rank) AS rank_dist
  FROM prepared a JOIN prepared b ON a.partner = b.partner AND a.country = b.country AND a.listing_id < b.listing_id),
{route('cand', 'partner, id_low, id_high')}
SELECT partner, id_low, id_high FROM routed WHERE prediction = 1.0"""

MATCH_COUNTS_BY_COUNTRY = f"""WITH RECURSIVE {_MATCHES},
c AS (SELECT country, count(*) AS candidates FROM cand GROUP BY country),
m AS (SELECT a.country, count(*) AS matches, count(DISTINCT id_a) AS matched_a, count(DISTINCT id_b) AS matched_b
      FROM matches JOIN prepared a ON a.listing_id = matches.id_a GROUP BY a.country)
SELECT c.country, candidates, coalesce(matches, 0) AS matches, coalesce(matched_a, 0) AS matched_a,
       coalesce(matched_b, 0) AS matched_b, coalesce(matches, 0) / candidates AS match_rate
FROM c LEFT JOIN m USING (country)"""

LINK_QUALITY_VS_LABELS = f"""WITH RECURSIVE {_MATCHES},
l AS (SELECT DISTINCT a_listing_id AS id_a, b_listing_id AS id_b FROM labelled_pairs
      WHERE a_listing_id IN (SELECT listing_id FROM current) AND b_listing_id IN (SELECT listing_id FROM current)),
ids AS (SELECT id_a AS i FROM l UNION SELECT id_b FROM l),
t AS (SELECT m.*, (m.id_a, m.id_b) IN (SELECT (id_a, id_b) FROM l) AS found,
             m.id_a IN (SELECT i FROM ids) OR m.id_b IN (SELECT i FROM ids) AS touching FROM matches m)
SELECT (SELECT count(*) FROM l) AS labelled, count(*) FILTER (WHERE found) AS found,
       CASE WHEN (SELECT count(*) FROM l) > 0 THEN count(*) FILTER (WHERE found) / (SELECT count(*) FROM l) END AS recall,
       count(*) FILTER (WHERE touching) AS touching, count(*) FILTER (WHERE touching AND NOT found) AS conflicting,
       CASE WHEN count(*) FILTER (WHERE touching) > 0
            THEN count(*) FILTER (WHERE touching AND found) / count(*) FILTER (WHERE touching) END AS precision_proxy
FROM t"""

BLOCKING_RECALL = f"""WITH {_CURRENT},
p AS (SELECT DISTINCT pair_id, a_listing_id, b_listing_id FROM labelled_pairs),
j AS (SELECT ca.country AS a_c, cb.country AS b_c FROM p JOIN current ca ON ca.listing_id = p.a_listing_id
      JOIN current cb ON cb.listing_id = p.b_listing_id)
SELECT a_c AS country, count(*) AS labelled, count(*) FILTER (WHERE a_c IS NOT NULL AND a_c = b_c) AS same_block,
       count(*) FILTER (WHERE a_c IS NOT NULL AND a_c = b_c) / count(*) AS recall FROM j GROUP BY a_c"""

LISTING_QUALITY_PROFILE = f"""WITH {_CURRENT}
SELECT partner, country, count(*) AS listings,
       count(*) FILTER (WHERE hotel_name IS NULL OR hotel_name = '') AS null_name,
       count(*) FILTER (WHERE city_name IS NULL) AS null_city,
       count(*) FILTER (WHERE rank IS NULL) AS null_rank,
       count(*) FILTER (WHERE lat IS NULL OR long IS NULL) AS null_coords,
       count(*) FILTER (WHERE lat = 0 AND long = 0) AS zero_coords,
       count(*) FILTER (WHERE regexp_full_match({_clean_name('hotel_name', 'city_name')}, ' *')) AS empty_clean,
       count(*) FILTER (WHERE rank IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL) AS linkable
FROM current GROUP BY partner, country"""

COUNTRY_VARIANTS = f"""WITH {_CURRENT}
SELECT lower(trim(country)) AS normal_country, list_sort(list(DISTINCT country)) AS spellings, count(*) AS listings
FROM current WHERE country IS NOT NULL GROUP BY 1 HAVING count(DISTINCT country) >= 2"""

INVALID_COORDINATES = f"""WITH {_CURRENT},
f AS (SELECT *, CASE WHEN lat IS NULL OR long IS NULL THEN 'missing' WHEN lat = 0 AND long = 0 THEN 'zero'
                     WHEN lat < -90 OR lat > 90 OR long < -180 OR long > 180 THEN 'out_of_range' END AS problem
      FROM current),
med AS (SELECT country, quantile_cont(lat, 0.5) AS m_lat, quantile_cont(long, 0.5) AS m_long
        FROM f WHERE problem IS NULL AND country IS NOT NULL GROUP BY country),
g AS (SELECT f.listing_id, f.partner, coalesce(problem, CASE WHEN f.country IS NOT NULL AND
             {_geo('f.lat', 'f.long', 'med.m_lat', 'med.m_long')} > 10 THEN 'far' END) AS problem
      FROM f LEFT JOIN med USING (country))
SELECT * FROM g WHERE problem IS NOT NULL"""

GEOCODE_KEYS = f"""WITH {_CURRENT}
SELECT translate({_clean_name('hotel_name', 'city_name')} || ' ' || {_clean_city('city_name')}, ' ', '+') AS address_key,
       count(*) AS listings FROM current GROUP BY 1"""

_FEED_FIELDS = "string_split(line, ',')"
_NUM = "'^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$'"


def _num_ok(i: int) -> str:
    return f"coalesce(regexp_matches(regexp_replace({_FEED_FIELDS}[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), {_NUM}), false)"


def _num(i: int) -> str:
    return f"TRY_CAST(regexp_replace({_FEED_FIELDS}[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE)"


_PARTNER_CHECK = f"""CASE WHEN len({_FEED_FIELDS}) < 6 THEN 'too_few_fields'
     WHEN NOT ({_num_ok(3)} AND {_num_ok(4)} AND {_num_ok(5)}) THEN 'bad_number' END"""

_TRAINING_CHECK = f"""CASE WHEN len({_FEED_FIELDS}) < 12 THEN 'too_few_fields'
     WHEN NOT ({' AND '.join(_num_ok(i) for i in (3, 4, 5, 9, 10, 11))}) THEN 'bad_number' END"""

READ_LISTINGS = f"""SELECT feed, file_name, line_no + 1 AS row_id,
       {_FEED_FIELDS}[1] AS hotel_name, {_FEED_FIELDS}[2] AS country, {_FEED_FIELDS}[3] AS city_name,
       {_num(3)} AS rank, {_num(4)} AS lat, {_num(5)} AS long
FROM feed_lines WHERE feed IN ('partner1', 'partner2') AND ({_PARTNER_CHECK}) IS NULL"""

READ_LABELED_PAIRS = f"""SELECT file_name, line_no, 1 AS label,
       {_FEED_FIELDS}[1] AS a_hotel_name, {_FEED_FIELDS}[2] AS a_country, {_FEED_FIELDS}[3] AS a_city_name,
       {_num(3)} AS a_rank, {_num(4)} AS a_lat, {_num(5)} AS a_long,
       {_FEED_FIELDS}[7] AS b_hotel_name, {_FEED_FIELDS}[8] AS b_country, {_FEED_FIELDS}[9] AS b_city_name,
       {_num(9)} AS b_rank, {_num(10)} AS b_lat, {_num(11)} AS b_long
FROM feed_lines WHERE feed = 'training' AND line_no <> 1 AND ({_TRAINING_CHECK}) IS NULL"""

QUARANTINE_BAD_LINES = f"""SELECT line_id, feed, file_name, line_no, {_PARTNER_CHECK} AS reason
FROM feed_lines WHERE feed IN ('partner1', 'partner2') AND ({_PARTNER_CHECK}) IS NOT NULL
UNION ALL
SELECT line_id, feed, file_name, line_no, {_TRAINING_CHECK}
FROM feed_lines WHERE feed = 'training' AND line_no <> 1 AND ({_TRAINING_CHECK}) IS NOT NULL"""

LINK_FEED_FILES = f"""WITH RECURSIVE rows AS ({READ_LISTINGS}),
prepared AS (SELECT feed, file_name, row_id, country, {_clean_name('hotel_name', 'city_name')} AS name, rank, lat, long FROM rows),
cand AS (
  SELECT a.file_name AS file_a, a.row_id AS id_a, b.file_name AS file_b, b.row_id AS id_b,
         {_name_dist('a.name', 'b.name')} AS name_dist,
         {_geo('a.lat', 'a.long', 'b.lat', 'b.long')} AS geo_dist, abs(a.rank - b.rank) AS rank_dist
  FROM prepared a JOIN prepared b ON a.country = b.country AND a.feed = 'partner1' AND b.feed = 'partner2'),
{route('cand', 'file_a, id_a, file_b, id_b')}
SELECT file_a, id_a, file_b, id_b FROM routed WHERE prediction = 1.0"""

STREAM_DAILY_EXPORT_COUNTS = """SELECT partner, time_bucket(INTERVAL 1 DAY, exported_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS versions, count(DISTINCT listing_id) AS listings, count(*) FILTER (WHERE deleted) AS tombstones
FROM hotel_listings GROUP BY ALL"""

LISTING_CHANGE_LOG = """WITH d AS (
  SELECT listing_id, partner, hotel_name, country, city_name, rank, lat, long, exported_at, deleted,
         min(ingested_at) AS ingested_at
  FROM hotel_listings GROUP BY listing_id, partner, hotel_name, country, city_name, rank, lat, long, exported_at, deleted),
s AS (
  SELECT *, lag(struct_pack(hotel_name, country, city_name, rank, lat, long, deleted)) OVER (
    PARTITION BY listing_id ORDER BY exported_at, ingested_at, deleted, partner NULLS FIRST, hotel_name NULLS FIRST,
    country NULLS FIRST, city_name NULLS FIRST, rank NULLS FIRST, lat NULLS FIRST, long NULLS FIRST) AS p
  FROM d)
SELECT listing_id, exported_at, 'hotel_name' AS field, CAST(p.hotel_name AS VARCHAR) AS old_value, CAST(hotel_name AS VARCHAR) AS new_value
FROM s WHERE p IS NOT NULL AND p.hotel_name IS DISTINCT FROM hotel_name
UNION ALL
SELECT listing_id, exported_at, 'country' AS field, CAST(p.country AS VARCHAR) AS old_value, CAST(country AS VARCHAR) AS new_value
FROM s WHERE p IS NOT NULL AND p.country IS DISTINCT FROM country
UNION ALL
SELECT listing_id, exported_at, 'city_name' AS field, CAST(p.city_name AS VARCHAR) AS old_value, CAST(city_name AS VARCHAR) AS new_value
FROM s WHERE p IS NOT NULL AND p.city_name IS DISTINCT FROM city_name
UNION ALL
SELECT listing_id, exported_at, 'rank' AS field, CAST(p.rank AS VARCHAR) AS old_value, CAST(rank AS VARCHAR) AS new_value
FROM s WHERE p IS NOT NULL AND p.rank IS DISTINCT FROM rank
UNION ALL
SELECT listing_id, exported_at, 'lat' AS field, CAST(p.lat AS VARCHAR) AS old_value, CAST(lat AS VARCHAR) AS new_value
FROM s WHERE p IS NOT NULL AND p.lat IS DISTINCT FROM lat
UNION ALL
SELECT listing_id, exported_at, 'long' AS field, CAST(p.long AS VARCHAR) AS old_value, CAST(long AS VARCHAR) AS new_value
FROM s WHERE p IS NOT NULL AND p.long IS DISTINCT FROM long
UNION ALL
SELECT listing_id, exported_at, 'deleted' AS field, CAST(p.deleted AS VARCHAR) AS old_value, CAST(deleted AS VARCHAR) AS new_value
FROM s WHERE p IS NOT NULL AND p.deleted IS DISTINCT FROM deleted"""

LINK_LISTINGS_NORMALISED_COUNTRY = LINK_LISTINGS_FIXED_TREE.replace(
    "SELECT listing_id, partner, country, ", "SELECT listing_id, partner, lower(trim(country)) AS country, ", 1
)

NEGATIVE_PAIRS_FIXED_LATITUDE = NEGATIVE_PAIRS.replace("y.a_lat AS b_lat", "y.b_lat AS b_lat")

# Jobs whose result equals another job's statement.
ALIASES = {
    "stream_current_listings": "CURRENT_LISTINGS",
    "stream_link_listings": "LINK_LISTINGS_FIXED_TREE",
    "refresh_matches": "LINK_LISTINGS_FIXED_TREE",
}

# Statements that state part of a job's result (some of its columns).
PARTIAL = {"match_explanations": "MATCH_EXPLANATIONS_LEAVES"}


def statements() -> dict[str, str]:
    """Job name -> statement, for every job whose whole result is stated."""
    partial = set(PARTIAL.values())
    out = {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and isinstance(value, str) and not name.startswith("_") and name not in partial
    }
    for job, const in ALIASES.items():
        out[job] = globals()[const]
    return out
