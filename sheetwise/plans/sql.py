"""Independent SQL statements of what the jobs compute, for cross-checking.

Each constant is a complete DuckDB query over the input tables registered
as views under their own names (``sheet_files``, ``sheet_rows``,
``label_rules``...).  They restate the job definitions without sharing any
code with the Spark plans, so tests can compare the two.
"""

from __future__ import annotations

# Unicode-aware strip of leading and trailing white space.
_STRIP = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM_RE}') THEN CAST({s} AS DOUBLE) END)"


def _year(x: str) -> str:
    return f"CAST(floor({_num(x)}) AS INTEGER)"


def _kg(v: str) -> str:
    return f"({v} * CAST(1000 AS DOUBLE) * CAST(60 AS DOUBLE))"


def _lb(v: str) -> str:
    return f"({_kg(v)} * CAST(2.20462262185 AS DOUBLE))"


_DATASET = (r"lower(regexp_replace(regexp_replace(regexp_replace(file_name, '^[0-9][a-z] - ', ''),"
            r" '\.xlsx', '', 'g'), '[^\p{L}\p{N}_]+', '_', 'g'))")

_FAMILY = """CASE
  WHEN dataset IN ('total_production','domestic_consumption','gross_opening_stocks',
                   'exports_crop_year','exports_calendar_year') THEN 'producer'
  WHEN dataset IN ('imports','re_exports') THEN 'member'
  WHEN dataset IN ('non_member_imports','non_member_re_exports') THEN 'nonmember'
  WHEN dataset = 'prices_paid_to_growers' THEN 'grower' END"""

_RECIPES = ("'total_production','domestic_consumption','gross_opening_stocks','exports_crop_year',"
            "'exports_calendar_year','imports','re_exports','non_member_imports',"
            "'non_member_re_exports','prices_paid_to_growers','indicator_prices'")

# Current deliveries, clash winners and the de-duplicated current grid.
CURRENT_GRID_CTES = f"""
files AS (SELECT *, {_DATASET} AS dataset FROM sheet_files),
cur AS (SELECT * FROM files
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1),
win AS (SELECT * FROM cur
        QUALIFY row_number() OVER (PARTITION BY publisher, commodity, release, dataset
                                   ORDER BY path DESC) = 1),
grid AS (SELECT DISTINCT ON (r.file_id, r.row_no) w.publisher, w.commodity, w.release, w.dataset,
                r.file_id, w.path, r.row_no, r.cells
         FROM sheet_rows r JOIN win w ON r.file_id = w.file_id)"""

# Body rows (row 5 to last - 1, capped per family) with labels, roles and headings,
# melted to one row per labelled column.
FACTS_CTES = CURRENT_GRID_CTES + f""",
ctx AS (SELECT *, max(row_no) OVER (PARTITION BY file_id) AS last_row,
               max(CASE WHEN row_no = 4 THEN cells END) OVER (PARTITION BY file_id) AS hdr,
               {_FAMILY} AS family
        FROM grid),
body AS (SELECT *, {_strip('cells[1]')} AS label FROM ctx
         WHERE row_no >= 5
           AND row_no <= CASE WHEN dataset IN ('non_member_imports','non_member_re_exports')
                                THEN least(last_row - 1, 130)
                              WHEN dataset = 'prices_paid_to_growers' THEN least(last_row - 1, 77)
                              ELSE last_row - 1 END
           AND list_count(cells) > 0),
rules AS (SELECT DISTINCT ON (family, label) family, label, role FROM label_rules),
roled AS (SELECT b.*, r.role FROM body b LEFT JOIN rules r ON r.family = b.family AND r.label = b.label),
headed AS (SELECT *, last_value(CASE WHEN role = 'heading' THEN label END IGNORE NULLS)
                       OVER (PARTITION BY file_id ORDER BY row_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS heading
           FROM roled),
facts AS (SELECT publisher, commodity, release, dataset, file_id, row_no, label, role, heading,
                 p AS position, hdr[p + 1] AS header, cells[p + 1] AS raw_value,
                 {_num('cells[p + 1]')} AS value
          FROM (SELECT *, unnest(generate_series(1, len(hdr) - 1)) AS p FROM headed)
          WHERE hdr[p + 1] IS NOT NULL)"""

PRODUCER_CROP_CTES = FACTS_CTES + f""",
crop AS (SELECT publisher, commodity, release, dataset, label AS country,
                replace(replace(heading, ' group', ''), ' Group', '') AS harvest_group,
                header AS crop_year,
                CASE WHEN regexp_full_match(substr(header, 1, 4), '[0-9]{{4}}')
                     THEN CAST(substr(header, 1, 4) AS INTEGER) END AS crop_year_beg,
                value AS value_1k_bags, file_id
         FROM facts
         WHERE dataset IN ('total_production','domestic_consumption','gross_opening_stocks',
                           'exports_crop_year') AND role IS NULL)"""

DATASET_NAMES = f"""
SELECT file_id, publisher, commodity, release, {_DATASET} AS dataset,
       {_DATASET} IN ({_RECIPES}) AS has_recipe
FROM sheet_files"""

INGEST_WORKBOOKS = f"""
WITH {CURRENT_GRID_CTES}
SELECT publisher, commodity, release, dataset, file_id, path, row_no, cells FROM grid"""

VALIDATE_DELIVERIES = f"""
WITH {CURRENT_GRID_CTES},
shape AS (SELECT file_id, count(DISTINCT row_no) AS n_rows,
                 bool_or(row_no = 4 AND list_count(cells[2:]) > 0) AS has_header,
                 bool_or(row_no >= 5 AND list_count(cells) > 0) AS has_body
          FROM sheet_rows GROUP BY file_id)
SELECT f.file_id, f.dataset,
       CASE WHEN c.file_id IS NULL THEN 'superseded'
            WHEN w.file_id IS NULL THEN 'clash'
            WHEN f.dataset NOT IN ({_RECIPES}) THEN 'no_recipe'
            WHEN NOT coalesce(s.has_header, false) THEN 'no_header'
            WHEN NOT coalesce(s.has_body, false) THEN 'empty_body'
            ELSE 'ok' END AS status,
       coalesce(s.n_rows, 0) AS n_rows
FROM files f LEFT JOIN cur c USING (file_id) LEFT JOIN win w USING (file_id)
LEFT JOIN shape s USING (file_id)"""

TIDY_PRODUCER_CROP_SHEETS = f"""
WITH {PRODUCER_CROP_CTES}
SELECT publisher, commodity, release, dataset, country, harvest_group, crop_year, crop_year_beg,
       crop_year_beg + 1 AS crop_year_end, value_1k_bags,
       {_kg('value_1k_bags')} AS value_kg, {_lb('value_1k_bags')} AS value_lb
FROM crop"""

LEDGER_CTES = PRODUCER_CROP_CTES + f""",
units AS (SELECT *, crop_year_beg + 1 AS crop_year_end, value_1k_bags AS v_1k_bags,
                 {_kg('value_1k_bags')} AS v_kg, {_lb('value_1k_bags')} AS v_lb FROM crop),
o AS (SELECT * FROM units WHERE dataset = 'gross_opening_stocks'),
p AS (SELECT * FROM units WHERE dataset = 'total_production'),
c AS (SELECT * FROM units WHERE dataset = 'domestic_consumption'),
e AS (SELECT * FROM units WHERE dataset = 'exports_crop_year'),
aligned AS (
  SELECT o.publisher, o.commodity, o.release, o.country, o.harvest_group, o.crop_year,
         o.crop_year_beg, o.crop_year_end,
         o.v_1k_bags AS openstock_1k_bags, o.v_kg AS openstock_kg, o.v_lb AS openstock_lb,
         p.v_1k_bags AS production_1k_bags, p.v_kg AS production_kg, p.v_lb AS production_lb,
         c.v_1k_bags AS consumption_1k_bags, c.v_kg AS consumption_kg, c.v_lb AS consumption_lb,
         e.v_1k_bags AS exports_1k_bags, e.v_kg AS exports_kg, e.v_lb AS exports_lb
  FROM o
  LEFT JOIN p ON p.publisher = o.publisher AND p.commodity = o.commodity AND p.release = o.release
    AND p.country IS NOT DISTINCT FROM o.country AND p.harvest_group IS NOT DISTINCT FROM o.harvest_group
    AND p.crop_year IS NOT DISTINCT FROM o.crop_year AND p.crop_year_beg IS NOT DISTINCT FROM o.crop_year_beg
  LEFT JOIN c ON c.publisher = o.publisher AND c.commodity = o.commodity AND c.release = o.release
    AND c.country IS NOT DISTINCT FROM o.country AND c.harvest_group IS NOT DISTINCT FROM o.harvest_group
    AND c.crop_year IS NOT DISTINCT FROM o.crop_year AND c.crop_year_beg IS NOT DISTINCT FROM o.crop_year_beg
  LEFT JOIN e ON e.publisher = o.publisher AND e.commodity = o.commodity AND e.release = o.release
    AND e.country IS NOT DISTINCT FROM o.country AND e.harvest_group IS NOT DISTINCT FROM o.harvest_group
    AND e.crop_year IS NOT DISTINCT FROM o.crop_year AND e.crop_year_beg IS NOT DISTINCT FROM o.crop_year_beg),
raw AS (
  SELECT *,
    round_even((openstock_1k_bags + production_1k_bags - consumption_1k_bags - exports_1k_bags) * 100.0, 0) / 100.0 + 0.0 AS r_1k_bags,
    round_even((openstock_kg + production_kg - consumption_kg - exports_kg) * 100.0, 0) / 100.0 + 0.0 AS r_kg,
    round_even((openstock_lb + production_lb - consumption_lb - exports_lb) * 100.0, 0) / 100.0 + 0.0 AS r_lb
  FROM aligned),
bal AS (
  SELECT *,
    coalesce(greatest(0.0, r_1k_bags), 0.0) AS closestock_1k_bags,
    coalesce(greatest(0.0, r_kg), 0.0) AS closestock_kg,
    coalesce(greatest(0.0, r_lb), 0.0) AS closestock_lb,
    CASE WHEN r_1k_bags < 0 THEN -r_1k_bags ELSE 0.0 END AS imports_1k_bags,
    CASE WHEN r_kg < 0 THEN -r_kg ELSE 0.0 END AS imports_kg,
    CASE WHEN r_lb < 0 THEN -r_lb ELSE 0.0 END AS imports_lb
  FROM raw),
ledger AS (
SELECT publisher, commodity, release, country, harvest_group, crop_year, crop_year_beg, crop_year_end,
  openstock_1k_bags, openstock_kg, openstock_lb, production_1k_bags, production_kg, production_lb,
  consumption_1k_bags, consumption_kg, consumption_lb, exports_1k_bags, exports_kg, exports_lb,
  closestock_1k_bags, closestock_kg, closestock_lb, imports_1k_bags, imports_kg, imports_lb,
  CASE WHEN country IS NOT NULL THEN lead(openstock_1k_bags) OVER w - closestock_1k_bags END AS stock_adj_1k_bags,
  CASE WHEN country IS NOT NULL THEN lead(openstock_kg) OVER w - closestock_kg END AS stock_adj_kg,
  CASE WHEN country IS NOT NULL THEN lead(openstock_lb) OVER w - closestock_lb END AS stock_adj_lb
FROM bal
WINDOW w AS (PARTITION BY publisher, commodity, release, country
             ORDER BY crop_year_beg NULLS LAST, crop_year NULLS LAST, harvest_group NULLS LAST))"""

STOCK_LEDGER = f"""
WITH {LEDGER_CTES}
SELECT * FROM ledger"""

SHEET_CELLS_LONG = f"""
WITH {CURRENT_GRID_CTES},
ctx AS (SELECT *, max(row_no) OVER (PARTITION BY file_id) AS last_row,
               max(CASE WHEN row_no = 4 THEN cells END) OVER (PARTITION BY file_id) AS hdr
        FROM grid),
body AS (SELECT * FROM ctx WHERE row_no >= 5 AND row_no <= last_row - 1 AND list_count(cells) > 0)
SELECT publisher, commodity, release, dataset, row_no, CAST(p AS INTEGER) AS position,
       {_strip('cells[1]')} AS label, hdr[p + 1] AS header, cells[p + 1] AS raw_value
FROM (SELECT *, unnest(generate_series(1, len(hdr) - 1)) AS p FROM body)
WHERE hdr[p + 1] IS NOT NULL"""

QUARANTINE_BAD_CELLS = f"""
WITH {CURRENT_GRID_CTES},
ctx AS (SELECT *, max(CASE WHEN row_no = 4 THEN cells END) OVER (PARTITION BY file_id) AS hdr
        FROM grid WHERE dataset IN ({_RECIPES})),
cells AS (SELECT file_id, dataset, row_no, CAST(p AS INTEGER) AS position, cells[p + 1] AS raw_value
          FROM (SELECT *, unnest(generate_series(1, len(hdr) - 1)) AS p FROM ctx WHERE row_no >= 5)
          WHERE hdr[p + 1] IS NOT NULL)
SELECT * FROM cells
WHERE raw_value IS NOT NULL AND {_strip('raw_value')} <> ''
  AND NOT regexp_full_match({_strip('raw_value')}, '{_NUM_RE}')"""

PASSTHROUGH_SHEETS = f"""
WITH {CURRENT_GRID_CTES}
SELECT publisher, commodity, release, dataset, row_no, cells FROM grid
WHERE dataset NOT IN ({_RECIPES})"""

NAME_CLASH_REPORT = f"""
WITH {CURRENT_GRID_CTES}
SELECT publisher, commodity, release, dataset, count(DISTINCT path) AS n_files, max(path) AS winner_path
FROM cur GROUP BY ALL HAVING count(DISTINCT path) >= 2"""

LATE_DELIVERIES = """
WITH f AS (
  SELECT file_id, path, modified_at, landed_at,
         CAST(trunc((epoch_us(landed_at) - epoch_us(modified_at)) / 1000000) AS BIGINT) AS lag_seconds
  FROM sheet_files),
j AS (
  SELECT a.file_id, a.path, a.lag_seconds,
         EXISTS (SELECT 1 FROM f b WHERE b.path = a.path AND b.file_id <> a.file_id
                 AND (b.modified_at > a.modified_at OR (b.modified_at = a.modified_at AND b.file_id > a.file_id))
                 AND b.landed_at < a.landed_at) AS arrived_after_newer
  FROM f a)
SELECT * FROM j WHERE lag_seconds > 604800 OR arrived_after_newer"""

SET_COMPLETENESS = f"""
WITH {CURRENT_GRID_CTES},
sets AS (SELECT DISTINCT publisher, commodity, release FROM sheet_files),
names AS (SELECT unnest([{_RECIPES}]) AS dataset),
present AS (SELECT DISTINCT publisher, commodity, release, dataset FROM cur),
j AS (SELECT s.publisher, s.commodity, s.release, n.dataset, p.dataset IS NOT NULL AS present
      FROM sets s CROSS JOIN names n
      LEFT JOIN present p ON p.publisher = s.publisher AND p.commodity = s.commodity
        AND p.release = s.release AND p.dataset = n.dataset)
SELECT *, CAST(sum(CAST(present AS INTEGER)) OVER (PARTITION BY publisher, commodity, release) AS INTEGER)
       AS n_present_in_set
FROM j"""

REPEATED_SHEET_ROWS = """
WITH c AS (SELECT file_id, row_no, count(*) AS n FROM sheet_rows GROUP BY ALL)
SELECT file_id, count(*) FILTER (WHERE n > 1) AS n_repeated_rows, CAST(sum(n - 1) AS BIGINT) AS n_extra
FROM c GROUP BY file_id HAVING count(*) FILTER (WHERE n > 1) > 0"""

CROP_YEAR_LABELS = f"""
WITH {CURRENT_GRID_CTES},
h AS (SELECT file_id, unnest(generate_series(3, len(cells))) AS i, cells FROM grid
      WHERE row_no = 4 AND dataset IN ('total_production','domestic_consumption',
                                       'gross_opening_stocks','exports_crop_year')),
l AS (SELECT cells[i] AS crop_year, count(DISTINCT file_id) AS n_sheets FROM h
      WHERE cells[i] IS NOT NULL GROUP BY 1)
SELECT crop_year,
       CASE WHEN regexp_full_match(substr(crop_year, 1, 4), '[0-9]{{4}}')
            THEN CAST(substr(crop_year, 1, 4) AS INTEGER) END AS crop_year_beg,
       CASE WHEN regexp_full_match(substr(crop_year, 1, 4), '[0-9]{{4}}')
            THEN CAST(substr(crop_year, 1, 4) AS INTEGER) + 1 END AS crop_year_end,
       n_sheets
FROM l"""

TIDY_PRODUCER_CALENDAR_EXPORTS = f"""
WITH {FACTS_CTES}
SELECT publisher, commodity, release, label AS country, {_year('header')} AS calendar_year,
       value AS exports_1k_bags, {_kg('value')} AS exports_kg, {_lb('value')} AS exports_lb
FROM facts WHERE dataset = 'exports_calendar_year' AND role IS NULL"""

TIDY_NONMEMBER_TRADE = f"""
WITH {FACTS_CTES}
SELECT publisher, commodity, release, dataset, heading AS region, label AS country,
       'non-member' AS ico_member, {_year('header')} AS calendar_year,
       value AS value_1k_bags, {_kg('value')} AS value_kg, {_lb('value')} AS value_lb
FROM facts WHERE dataset IN ('non_member_imports','non_member_re_exports') AND role IS NULL"""

TIDY_GROWER_PRICES = f"""
WITH {FACTS_CTES}
SELECT publisher, commodity, release, label AS country,
       lower(replace(heading, ' ', '_')) AS indicator_name, {_year('header')} AS calendar_year,
       value AS price_paid_cents_per_lb, value / 100.0 AS price_paid_dollars_per_lb
FROM facts WHERE dataset = 'prices_paid_to_growers' AND role IS NULL"""

_INDICATOR_REST = f"""
ictx AS (SELECT *, max(CASE WHEN row_no = 4 THEN cells END) OVER (PARTITION BY file_id) AS hdr
         FROM grid WHERE dataset = 'indicator_prices'),
ibody AS (SELECT *, coalesce(regexp_matches(cells[1], '^[0-9]{{4}}'), false) AS is_year
          FROM ictx WHERE row_no BETWEEN 5 AND 425 AND list_count(cells) > 0),
iyear AS (SELECT *, last_value(CASE WHEN is_year THEN row_no END IGNORE NULLS)
                      OVER (PARTITION BY file_id ORDER BY row_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year_row
          FROM ibody),
icells AS (SELECT m.publisher, m.commodity, m.release, m.file_id, m.is_year,
                  {_year('y.cells[1]')} AS calendar_year, m.cells[1] AS calendar_month,
                  lower(replace(replace(m.hdr[p + 1], chr(10), ''), ' ', '_')) AS indicator_name,
                  {_num('m.cells[p + 1]')} AS cents,
                  {_num('y.cells[p + 1]')} AS cents_ann
           FROM (SELECT *, unnest(generate_series(1, len(hdr) - 1)) AS p FROM iyear) m
           LEFT JOIN ibody y ON y.file_id = m.file_id AND y.row_no = m.year_row
           WHERE m.hdr[p + 1] IS NOT NULL),
iprices AS (SELECT publisher, commodity, release, calendar_year, calendar_month, indicator_name,
                   cents AS indicator_price_cents_per_lb, cents / 100.0 AS indicator_price_dollars_per_lb,
                   cents_ann AS indicator_price_cents_per_lb_ann,
                   cents_ann / 100.0 AS indicator_price_dollars_per_lb_ann
            FROM icells WHERE NOT is_year),
annual AS (SELECT publisher, commodity, release, calendar_year, indicator_name,
                  indicator_price_cents_per_lb_ann, indicator_price_dollars_per_lb_ann
           FROM iprices WHERE calendar_month = 'January')"""

INDICATOR_CTES = CURRENT_GRID_CTES + "," + _INDICATOR_REST

TIDY_INDICATOR_PRICES = f"""
WITH {INDICATOR_CTES}
SELECT * FROM iprices"""

ANNUAL_INDICATORS = f"""
WITH {INDICATOR_CTES}
SELECT * FROM annual"""

BUILD_GROWER_VS_INDICATOR = f"""
WITH {FACTS_CTES}, {_INDICATOR_REST},
grower AS (SELECT publisher, commodity, release, label AS country,
                  lower(replace(heading, ' ', '_')) AS indicator_name, {_year('header')} AS calendar_year,
                  value AS price_paid_cents_per_lb, value / 100.0 AS price_paid_dollars_per_lb
           FROM facts WHERE dataset = 'prices_paid_to_growers' AND role IS NULL)
SELECT g.*, a.indicator_price_cents_per_lb_ann, a.indicator_price_dollars_per_lb_ann
FROM grower g
LEFT JOIN annual a USING (publisher, commodity, release, indicator_name, calendar_year)"""

POPULATION_CTES = """
pbase AS (SELECT DISTINCT ON (loc_id, variant, year) location AS country, year,
                 pop_jan1 * CAST(1000 AS DOUBLE) AS population_boy,
                 pop_jul1 * CAST(1000 AS DOUBLE) AS population_mid
          FROM population_estimates WHERE variant = 'Medium'),
pcomp AS (SELECT m.composite AS country, b.year,
                 coalesce(sum(b.population_boy), 0.0) AS population_boy,
                 coalesce(sum(b.population_mid), 0.0) AS population_mid
          FROM pbase b JOIN composite_members m ON m.member = b.country GROUP BY ALL),
pop AS (SELECT * FROM pbase UNION ALL SELECT * FROM pcomp),
alias AS (SELECT DISTINCT ON (alias_set, name) alias_set, name, population_name FROM name_aliases)"""

POPULATION_DIMENSION = f"""
WITH {POPULATION_CTES}
SELECT * FROM pop"""

BUILD_PRODUCER_CROPYEAR = f"""
WITH {LEDGER_CTES}, {POPULATION_CTES},
named AS (SELECT l.*, coalesce(a.population_name, l.country) AS join_name FROM ledger l
          LEFT JOIN alias a ON a.alias_set = 'producer' AND a.name = l.country)
SELECT n.* EXCLUDE (join_name), b.population_boy AS population_beg, b.population_mid AS population_mid,
       e.population_boy AS population_end
FROM named n
LEFT JOIN pop b ON b.country = n.join_name AND b.year = n.crop_year_beg
LEFT JOIN pop e ON e.country = n.join_name AND e.year = n.crop_year_end"""

BUILD_EXPORTS_CALYEAR = f"""
WITH {FACTS_CTES}, {POPULATION_CTES},
cal AS (SELECT publisher, commodity, release, label AS country, {_year('header')} AS calendar_year,
               value AS exports_1k_bags, {_kg('value')} AS exports_kg, {_lb('value')} AS exports_lb
        FROM facts WHERE dataset = 'exports_calendar_year' AND role IS NULL),
named AS (SELECT c.*, coalesce(a.population_name, c.country) AS join_name FROM cal c
          LEFT JOIN alias a ON a.alias_set = 'producer' AND a.name = c.country)
SELECT n.* EXCLUDE (join_name), p.population_boy, p.population_mid
FROM named n LEFT JOIN pop p ON p.country = n.join_name AND p.year = n.calendar_year"""

TRADE_CTES = PRODUCER_CROP_CTES + f""",
member AS (SELECT f.publisher, f.commodity, f.release, f.dataset, rm.region, f.label AS country,
                  {_year('f.header')} AS calendar_year, f.value, f.file_id
           FROM facts f LEFT JOIN region_map rm ON rm.country = f.label
           WHERE f.dataset IN ('imports','re_exports') AND (f.role IS NULL OR f.role <> 'exclude')),
parts AS (SELECT m.*, ce.combined, ce.since_year,
                 CASE WHEN m.country = ce.first_part THEN 'first'
                      WHEN m.country = ce.second_part THEN 'second'
                      WHEN m.country = ce.combined THEN 'combined' END AS role
          FROM member m JOIN combined_entities ce
            ON m.country IN (ce.first_part, ce.second_part, ce.combined)),
yearly AS (SELECT publisher, commodity, release, dataset, combined, calendar_year,
                  sum(value) FILTER (WHERE role = 'first') AS a,
                  sum(value) FILTER (WHERE role = 'second') AS b,
                  max(value) FILTER (WHERE role = 'combined') AS c,
                  any_value(since_year) AS since_year
           FROM parts GROUP BY ALL),
shares AS (SELECT publisher, commodity, release, dataset, combined,
                  sum(a) FILTER (WHERE calendar_year >= since_year) AS num,
                  sum(a + b) FILTER (WHERE calendar_year >= since_year AND a IS NOT NULL AND b IS NOT NULL) AS den
           FROM yearly GROUP BY ALL),
filled AS (SELECT p.publisher, p.commodity, p.release, p.dataset, p.region, p.country, p.calendar_year,
                  coalesce(p.value, CASE WHEN p.role = 'first' THEN y.c * (CASE WHEN s.den <> 0 THEN s.num / s.den END)
                                         ELSE y.c * (1 - (CASE WHEN s.den <> 0 THEN s.num / s.den END)) END) AS value,
                  p.file_id
           FROM parts p
           JOIN yearly y USING (publisher, commodity, release, dataset, combined, calendar_year)
           JOIN shares s USING (publisher, commodity, release, dataset, combined)
           WHERE p.role IN ('first', 'second')),
member_split AS (
  SELECT publisher, commodity, release, dataset, region, country, calendar_year, value, file_id FROM member
  WHERE country NOT IN (SELECT first_part FROM combined_entities UNION SELECT second_part FROM combined_entities
                        UNION SELECT combined FROM combined_entities)
  UNION ALL SELECT * FROM filled),
trade AS (
  SELECT publisher, commodity, release, dataset, region, country, 'member' AS ico_member, calendar_year,
         value AS value_1k_bags, {_kg('value')} AS value_kg, {_lb('value')} AS value_lb, file_id
  FROM member_split
  UNION ALL
  SELECT publisher, commodity, release, dataset, heading AS region, label AS country,
         'non-member' AS ico_member, {_year('header')} AS calendar_year,
         value AS value_1k_bags, {_kg('value')} AS value_kg, {_lb('value')} AS value_lb, file_id
  FROM facts WHERE dataset IN ('non_member_imports','non_member_re_exports') AND role IS NULL)"""

TIDY_MEMBER_TRADE = f"""
WITH {TRADE_CTES}
SELECT * EXCLUDE (file_id) FROM trade WHERE ico_member = 'member'"""

COMBINED_ENTITY_SHARE = f"""
WITH {TRADE_CTES}
SELECT publisher, commodity, release, dataset, combined,
       CASE WHEN den <> 0 THEN num / den END AS share
FROM shares"""

BUILD_IMPORTS_RE_EXPORTS = f"""
WITH {TRADE_CTES}, {POPULATION_CTES},
paired AS (
  SELECT publisher, commodity, release, region, country, ico_member, calendar_year,
         max(value_1k_bags) FILTER (WHERE dataset IN ('imports','non_member_imports')) AS imports_1k_bags,
         max(value_kg) FILTER (WHERE dataset IN ('imports','non_member_imports')) AS imports_kg,
         max(value_lb) FILTER (WHERE dataset IN ('imports','non_member_imports')) AS imports_lb,
         max(value_1k_bags) FILTER (WHERE dataset IN ('re_exports','non_member_re_exports')) AS re_exports_1k_bags,
         max(value_kg) FILTER (WHERE dataset IN ('re_exports','non_member_re_exports')) AS re_exports_kg,
         max(value_lb) FILTER (WHERE dataset IN ('re_exports','non_member_re_exports')) AS re_exports_lb
  FROM trade GROUP BY ALL),
named AS (SELECT t.*, coalesce(a.population_name, t.country) AS join_name FROM paired t
          LEFT JOIN alias a ON a.alias_set = 'importer' AND a.name = t.country)
SELECT n.* EXCLUDE (join_name), p.population_boy, p.population_mid
FROM named n LEFT JOIN pop p ON p.country = n.join_name AND p.year = n.calendar_year"""

PRODUCTION_SHARE = f"""
WITH {PRODUCER_CROP_CTES}
SELECT publisher, commodity, release, country, crop_year,
       CASE WHEN sum(value_1k_bags) OVER w <> 0 THEN value_1k_bags / sum(value_1k_bags) OVER w END AS share
FROM crop WHERE dataset = 'total_production' AND value_1k_bags IS NOT NULL
WINDOW w AS (PARTITION BY publisher, commodity, release, crop_year)"""

TOP_EXPORTERS_BY_CROP_YEAR = f"""
WITH {PRODUCER_CROP_CTES},
e AS (SELECT publisher, commodity, release, crop_year, country, value_1k_bags AS exports_1k_bags,
             CAST(rank() OVER (PARTITION BY publisher, commodity, release, crop_year
                               ORDER BY value_1k_bags DESC) AS INTEGER) AS rank
      FROM crop WHERE dataset = 'exports_crop_year' AND value_1k_bags IS NOT NULL AND country IS NOT NULL)
SELECT * FROM e WHERE rank <= 5"""

HARVEST_GROUP_BALANCE = f"""
WITH {LEDGER_CTES}
SELECT publisher, commodity, release, harvest_group, crop_year,
       sum(openstock_1k_bags) AS openstock_1k_bags, sum(production_1k_bags) AS production_1k_bags,
       sum(consumption_1k_bags) AS consumption_1k_bags, sum(exports_1k_bags) AS exports_1k_bags,
       sum(closestock_1k_bags) AS closestock_1k_bags, count(*) AS n_countries
FROM ledger GROUP BY ALL"""

STOCK_TO_USE_RATIO = f"""
WITH {LEDGER_CTES}
SELECT publisher, commodity, release, country, crop_year,
       CASE WHEN consumption_1k_bags <> 0 THEN closestock_1k_bags / consumption_1k_bags END AS ratio
FROM ledger"""

ALIAS_CHAIN_RESOLUTION = """
WITH RECURSIVE links AS (
  SELECT DISTINCT ON (alias_set, name) alias_set, name, population_name FROM name_aliases),
walk(alias_set, name, cur, seen, steps, done, cycle) AS (
  SELECT alias_set, name, name, [name], 0, false, false FROM links
  UNION ALL
  SELECT w.alias_set, w.name,
         CASE WHEN l.name IS NOT NULL AND l.population_name <> w.cur THEN l.population_name ELSE w.cur END,
         list_append(w.seen, l.population_name),
         w.steps + CASE WHEN l.name IS NOT NULL AND l.population_name <> w.cur THEN 1 ELSE 0 END,
         l.name IS NULL OR l.population_name = w.cur OR list_contains(w.seen, l.population_name),
         l.name IS NOT NULL AND l.population_name <> w.cur AND list_contains(w.seen, l.population_name)
  FROM walk w LEFT JOIN links l ON l.alias_set = w.alias_set AND l.name = w.cur
  WHERE NOT w.done)
SELECT alias_set, name, CASE WHEN cycle THEN NULL ELSE cur END AS final_name, CAST(steps AS INTEGER) AS steps
FROM walk WHERE done"""

HEADING_FILL_DOWN = f"""
WITH {CURRENT_GRID_CTES},
ctx AS (SELECT *, max(row_no) OVER (PARTITION BY file_id) AS last_row, {_FAMILY} AS family FROM grid
        WHERE dataset IN ('total_production','domestic_consumption','gross_opening_stocks',
                          'exports_crop_year','exports_calendar_year','non_member_imports',
                          'non_member_re_exports','prices_paid_to_growers')),
body AS (SELECT *, {_strip('cells[1]')} AS label FROM ctx
         WHERE row_no >= 5 AND row_no <= last_row - 1 AND list_count(cells) > 0),
rules AS (SELECT DISTINCT ON (family, label) family, label, role FROM label_rules),
roled AS (SELECT b.*, r.role FROM body b LEFT JOIN rules r ON r.family = b.family AND r.label = b.label)
SELECT publisher, commodity, release, dataset, row_no, label,
       last_value(CASE WHEN role = 'heading' THEN label END IGNORE NULLS)
         OVER (PARTITION BY file_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS heading
FROM roled
QUALIFY role IS NULL OR role <> 'heading'"""

SHEET_LAYOUT_PROFILE = f"""
WITH {CURRENT_GRID_CTES},
hdr AS (SELECT file_id, list_filter(cells[2:], lambda x: x IS NOT NULL) AS h FROM grid WHERE row_no = 4),
yrs AS (SELECT file_id, len(h) AS header_cells,
               list_transform(list_filter(h, lambda x: regexp_matches(x, '^[0-9]{{4}}')),
                              lambda x: CAST(substr(x, 1, 4) AS INTEGER)) AS y FROM hdr),
prof AS (SELECT file_id, count(*) AS n_rows, max(row_no) AS last_row, CAST(max(len(cells)) AS INTEGER) AS max_width,
                count(*) FILTER (WHERE list_count(cells) = 0) AS blank_rows
         FROM grid GROUP BY file_id)
SELECT w.file_id, w.dataset, coalesce(p.n_rows, 0) AS n_rows, p.last_row,
       coalesce(y.header_cells, 0) AS header_cells, p.max_width,
       list_min(y.y) AS first_year, list_max(y.y) AS last_year, coalesce(p.blank_rows, 0) AS blank_rows
FROM win w LEFT JOIN prof p USING (file_id) LEFT JOIN yrs y USING (file_id)"""

REVISION_CELL_CHANGES = """
WITH ranked AS (SELECT file_id, path, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rk,
                       count(*) OVER (PARTITION BY path) AS n FROM sheet_files),
pair AS (SELECT * FROM ranked WHERE n >= 2 AND rk <= 2),
ids AS (SELECT path, max(file_id) FILTER (WHERE rk = 2) AS old_file_id,
               max(file_id) FILTER (WHERE rk = 1) AS new_file_id FROM pair GROUP BY path),
rows AS (SELECT DISTINCT ON (file_id, row_no) file_id, row_no, cells FROM sheet_rows),
cells AS (SELECT p.path, p.rk, r.row_no, i - 1 AS position, r.cells[i] AS value
          FROM pair p JOIN rows r USING (file_id), unnest(generate_series(1, len(r.cells))) AS t(i)),
both_sides AS (SELECT path, row_no, position,
                      max(CASE WHEN rk = 2 THEN coalesce(value, chr(0)) END) AS o,
                      max(CASE WHEN rk = 1 THEN coalesce(value, chr(0)) END) AS nw
               FROM cells GROUP BY ALL)
SELECT b.path, i.old_file_id, i.new_file_id, b.row_no, CAST(b.position AS INTEGER) AS position,
       nullif(b.o, chr(0)) AS old_value, nullif(b.nw, chr(0)) AS new_value
FROM both_sides b JOIN ids i USING (path)
WHERE nullif(b.o, chr(0)) IS DISTINCT FROM nullif(b.nw, chr(0))"""

EXPORTS_CROP_VS_CALENDAR = f"""
WITH {PRODUCER_CROP_CTES},
a AS (SELECT publisher, commodity, release, country, crop_year_beg AS year, value_1k_bags AS v
      FROM crop WHERE dataset = 'exports_crop_year'),
b AS (SELECT publisher, commodity, release, label AS country, {_year('header')} AS year, value AS v
      FROM facts WHERE dataset = 'exports_calendar_year' AND role IS NULL),
u AS (SELECT *, 1 AS side FROM a UNION ALL SELECT *, 2 AS side FROM b)
SELECT publisher, commodity, release, country, year,
       max(v) FILTER (WHERE side = 1) AS crop_year_exports_1k_bags,
       max(v) FILTER (WHERE side = 2) AS calendar_exports_1k_bags,
       max(v) FILTER (WHERE side = 1) - max(v) FILTER (WHERE side = 2) AS difference
FROM u GROUP BY ALL"""

SHEET_TOTAL_CHECK = f"""
WITH {FACTS_CTES},
f AS (SELECT * FROM facts WHERE dataset IN ('total_production','domestic_consumption',
                                            'gross_opening_stocks','exports_crop_year','exports_calendar_year')),
tot AS (SELECT file_id, position, arg_min(value, row_no) AS reported, true AS has_total
        FROM f WHERE label = 'Total' GROUP BY ALL),
mem AS (SELECT publisher, commodity, release, dataset, file_id, position, header,
               coalesce(sum(value) FILTER (WHERE role IS NULL), 0.0) AS members_sum
        FROM f GROUP BY ALL)
SELECT m.publisher, m.commodity, m.release, m.dataset, m.header, t.reported, m.members_sum,
       t.reported - m.members_sum AS difference
FROM mem m JOIN tot t USING (file_id, position)"""

INDICATOR_ANNUAL_VS_MONTHS = f"""
WITH {INDICATOR_CTES},
g AS (SELECT publisher, commodity, release, indicator_name, calendar_year,
             bool_or(is_year) AS has_year,
             first(cents) FILTER (WHERE is_year) AS published,
             count(cents) FILTER (WHERE NOT is_year) AS n_months,
             avg(cents) FILTER (WHERE NOT is_year) AS monthly_mean
      FROM icells GROUP BY ALL)
SELECT publisher, commodity, release, indicator_name, calendar_year, published, n_months, monthly_mean,
       published - monthly_mean AS difference
FROM g WHERE has_year"""

UNMAPPED_MEMBER_REGIONS = f"""
WITH {TRADE_CTES}
SELECT DISTINCT publisher, commodity, release, dataset, country FROM trade
WHERE ico_member = 'member' AND region IS NULL"""

ENTITY_CROSSWALK = f"""
WITH {TRADE_CTES}, {POPULATION_CTES},
names AS (SELECT DISTINCT 'producer' AS alias_set, country FROM crop WHERE country IS NOT NULL
          UNION SELECT 'producer', label FROM facts WHERE dataset = 'exports_calendar_year'
                                                  AND role IS NULL AND label IS NOT NULL
          UNION SELECT 'importer', country FROM trade WHERE country IS NOT NULL)
SELECT n.alias_set, n.country, coalesce(a.population_name, n.country) AS join_name, a.name IS NOT NULL AS aliased
FROM names n LEFT JOIN alias a ON a.alias_set = n.alias_set AND a.name = n.country"""

INDICATOR_NAME_MATCHING = f"""
WITH {FACTS_CTES}, {_INDICATOR_REST},
g AS (SELECT DISTINCT publisher, commodity, release, lower(replace(heading, ' ', '_')) AS indicator_name
      FROM facts WHERE dataset = 'prices_paid_to_growers' AND role IS NULL),
i AS (SELECT DISTINCT publisher, commodity, release, indicator_name FROM iprices),
u AS (SELECT *, 1 AS side FROM i UNION ALL SELECT *, 2 AS side FROM g)
SELECT publisher, commodity, release, indicator_name, bool_or(side = 1) AS in_indicators,
       bool_or(side = 2) AS in_growers
FROM u GROUP BY ALL"""

GROWER_PRICE_SUMMARY = f"""
WITH g AS ({BUILD_GROWER_VS_INDICATOR})
SELECT publisher, commodity, release, indicator_name, calendar_year,
       count(price_paid_cents_per_lb) AS n_countries, avg(price_paid_cents_per_lb) AS mean_cents,
       max(indicator_price_cents_per_lb_ann) AS indicator_cents_ann
FROM g GROUP BY ALL"""

GROWER_SHARE_OF_INDICATOR = f"""
WITH g AS ({BUILD_GROWER_VS_INDICATOR})
SELECT publisher, commodity, release, country, indicator_name, calendar_year,
       CASE WHEN indicator_price_cents_per_lb_ann <> 0
            THEN price_paid_cents_per_lb / indicator_price_cents_per_lb_ann END AS share
FROM g"""

REGIONAL_TRADE_BALANCE = f"""
WITH t AS ({BUILD_IMPORTS_RE_EXPORTS})
SELECT publisher, commodity, release, ico_member, region, calendar_year,
       sum(imports_1k_bags) AS imports_1k_bags, sum(re_exports_1k_bags) AS re_exports_1k_bags,
       sum(imports_1k_bags) - coalesce(sum(re_exports_1k_bags), 0.0) AS net_imports_1k_bags
FROM t GROUP BY ALL"""

NET_IMPORTS_PER_CAPITA = f"""
WITH t AS ({BUILD_IMPORTS_RE_EXPORTS})
SELECT publisher, commodity, release, ico_member, country, calendar_year,
       CASE WHEN population_mid <> 0
            THEN (imports_kg - coalesce(re_exports_kg, 0.0)) / population_mid END AS kg_per_person
FROM t"""

PER_CAPITA_CONSUMPTION = f"""
WITH t AS ({BUILD_PRODUCER_CROPYEAR})
SELECT publisher, commodity, release, country, crop_year, consumption_kg, population_mid,
       CASE WHEN population_mid <> 0 THEN consumption_kg / population_mid END AS kg_per_person
FROM t"""

LATEST_RELEASE_LEDGER = f"""
WITH t AS ({BUILD_PRODUCER_CROPYEAR})
SELECT publisher, commodity, release AS latest_release, country, crop_year,
       closestock_1k_bags, imports_1k_bags, stock_adj_1k_bags
FROM t QUALIFY release = max(release) OVER (PARTITION BY publisher, commodity)"""

INDICATOR_MONTHLY_CHANGE = f"""
WITH {INDICATOR_CTES},
m AS (SELECT *, list_position(['january','february','march','april','may','june','july','august',
                               'september','october','november','december'],
                              lower({_strip('calendar_month')})) AS month
      FROM iprices)
SELECT publisher, commodity, release, indicator_name, calendar_year, month,
       CASE WHEN lag(indicator_price_cents_per_lb) OVER w <> 0
            THEN indicator_price_cents_per_lb / lag(indicator_price_cents_per_lb) OVER w - 1 END AS change
FROM m WHERE month IS NOT NULL
WINDOW w AS (PARTITION BY publisher, commodity, release, indicator_name ORDER BY calendar_year, month)"""

PRODUCTION_ROLLING_MEAN = f"""
WITH {PRODUCER_CROP_CTES}
SELECT publisher, commodity, release, country, crop_year_beg,
       avg(value_1k_bags) OVER (PARTITION BY publisher, commodity, release, country ORDER BY crop_year_beg
                                RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean_3y
FROM crop WHERE dataset = 'total_production' AND country IS NOT NULL"""

HARVEST_GROUP_CHANGES = f"""
WITH {PRODUCER_CROP_CTES},
g AS (SELECT publisher, commodity, country,
             count(DISTINCT harvest_group) + max(CASE WHEN harvest_group IS NULL THEN 1 ELSE 0 END) AS n_groups,
             min(release) AS first_release, max(release) AS last_release
      FROM crop WHERE dataset = 'total_production' AND country IS NOT NULL GROUP BY ALL)
SELECT * FROM g WHERE n_groups >= 2"""

CONSUMPTION_TREND_FIT = f"""
WITH {PRODUCER_CROP_CTES}
SELECT publisher, commodity, release, country,
       regr_slope(value_1k_bags, CAST(crop_year_beg AS DOUBLE)) AS slope,
       regr_intercept(value_1k_bags, CAST(crop_year_beg AS DOUBLE)) AS intercept,
       count(*) AS n_points
FROM crop WHERE dataset = 'domestic_consumption' AND country IS NOT NULL AND value_1k_bags IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3"""

UNMATCHED_POPULATION_NAMES = f"""
WITH {TRADE_CTES}, {POPULATION_CTES},
ledger_names AS (SELECT DISTINCT country FROM crop WHERE dataset = 'gross_opening_stocks'),
cal_names AS (SELECT DISTINCT label AS country FROM facts WHERE dataset = 'exports_calendar_year' AND role IS NULL),
trade_names AS (SELECT DISTINCT country FROM trade),
named AS (SELECT 'producer_cropyear' AS table_name, country, 'producer' AS alias_set FROM ledger_names
          UNION ALL SELECT 'exports_calyear', country, 'producer' FROM cal_names
          UNION ALL SELECT 'imports_re_exports', country, 'importer' FROM trade_names),
j AS (SELECT n.table_name, n.country, coalesce(a.population_name, n.country) AS join_name FROM named n
      LEFT JOIN alias a ON a.alias_set = n.alias_set AND a.name = n.country WHERE n.country IS NOT NULL)
SELECT DISTINCT * FROM j WHERE join_name NOT IN (SELECT country FROM pop WHERE country IS NOT NULL)"""

FACT_CTES = TRADE_CTES + """,
all_facts AS (
  SELECT c.publisher, c.commodity, c.release, c.dataset, c.country, c.crop_year AS period,
         c.value_1k_bags, c.file_id FROM crop c
  UNION ALL
  SELECT publisher, commodity, release, dataset, country, CAST(calendar_year AS VARCHAR), value_1k_bags, file_id
  FROM trade)"""

VALUE_COVERAGE = f"""
WITH {FACT_CTES}
SELECT publisher, commodity, release, dataset, period, count(*) AS n_rows, count(value_1k_bags) AS n_values,
       count(DISTINCT country) AS n_countries
FROM all_facts GROUP BY ALL"""

RELEASE_VALUE_CHANGES = f"""
WITH {FACT_CTES},
l AS (SELECT publisher, commodity, dataset, country, period, release, value_1k_bags,
             lag(release) OVER w AS prev_release, lag(value_1k_bags) OVER w AS prev_value_1k_bags
      FROM all_facts
      WINDOW w AS (PARTITION BY publisher, commodity, dataset, country, period ORDER BY release))
SELECT publisher, commodity, dataset, country, period, release, prev_release, value_1k_bags, prev_value_1k_bags
FROM l WHERE prev_release IS NOT NULL AND value_1k_bags IS DISTINCT FROM prev_value_1k_bags"""

COMBINED_SPLIT_AUDIT = f"""
WITH {TRADE_CTES},
outs AS (SELECT publisher, commodity, release, dataset, calendar_year,
                max(value) FILTER (WHERE role = 'first') AS first_out,
                max(value) FILTER (WHERE role = 'second') AS second_out
         FROM (SELECT f.*, CASE WHEN f.country = ce.first_part THEN 'first' ELSE 'second' END AS role
               FROM filled f JOIN combined_entities ce ON f.country IN (ce.first_part, ce.second_part))
         GROUP BY ALL)
SELECT y.publisher, y.commodity, y.release, y.dataset, y.calendar_year,
       y.c AS combined, y.a AS first_reported, y.b AS second_reported, o.first_out, o.second_out
FROM yearly y LEFT JOIN outs o USING (publisher, commodity, release, dataset, calendar_year)"""

UPSERT_REVISED_FACTS = f"""
WITH {FACT_CTES}
SELECT publisher, commodity, release, dataset, country, period, value_1k_bags, file_id FROM all_facts"""

# The same facts from the deliveries that had landed by the given moment.
FACTS_AS_OF = UPSERT_REVISED_FACTS.replace(
    "FROM sheet_files)", "FROM sheet_files WHERE landed_at <= TIMESTAMP '2022-06-30 00:00:00')", 1)

WORLD_TRADE_GAP = f"""
WITH {TRADE_CTES},
flows AS (SELECT publisher, commodity, release, calendar_year, exports_1k_bags AS e, NULL AS i, NULL AS r
          FROM ({TIDY_PRODUCER_CALENDAR_EXPORTS})
          UNION ALL
          SELECT publisher, commodity, release, calendar_year, NULL,
                 CASE WHEN dataset IN ('imports', 'non_member_imports') THEN value_1k_bags END,
                 CASE WHEN dataset IN ('re_exports', 'non_member_re_exports') THEN value_1k_bags END FROM trade),
s AS (SELECT publisher, commodity, release, calendar_year, sum(e) AS exports_1k_bags, sum(i) AS imports_1k_bags,
             sum(r) AS re_exports_1k_bags FROM flows WHERE calendar_year IS NOT NULL GROUP BY ALL),
g AS (SELECT *, exports_1k_bags - imports_1k_bags + coalesce(re_exports_1k_bags, 0) AS gap_1k_bags FROM s)
SELECT *, (SELECT sum(b.gap_1k_bags) FROM g b WHERE b.publisher = g.publisher AND b.commodity = g.commodity
           AND b.release = g.release AND b.calendar_year <= g.calendar_year) AS running_gap_1k_bags FROM g"""

PRICE_PASS_THROUGH = f"""
WITH p AS (SELECT *, price_paid_cents_per_lb AS g, indicator_price_cents_per_lb_ann AS w
           FROM ({BUILD_GROWER_VS_INDICATOR}) WHERE country IS NOT NULL),
c AS (SELECT a.publisher, a.commodity, a.release, a.country, a.indicator_name, a.calendar_year,
             CASE WHEN b.g <> 0 THEN a.g / b.g - 1 END AS dg, CASE WHEN b.w <> 0 THEN a.w / b.w - 1 END AS dw
      FROM p a LEFT JOIN p b ON a.publisher = b.publisher AND a.commodity = b.commodity AND a.release = b.release
           AND a.country = b.country AND a.indicator_name IS NOT DISTINCT FROM b.indicator_name
           AND a.calendar_year = b.calendar_year + 1),
l AS (SELECT a.*, b.dw AS dw_before
      FROM c a LEFT JOIN c b ON a.publisher = b.publisher AND a.commodity = b.commodity AND a.release = b.release
           AND a.country = b.country AND a.indicator_name IS NOT DISTINCT FROM b.indicator_name
           AND a.calendar_year = b.calendar_year + 1)
SELECT publisher, commodity, release, country, indicator_name,
       regr_count(dg, dw) AS n_same, CASE WHEN regr_count(dg, dw) >= 3 THEN regr_slope(dg, dw) END AS same_year,
       regr_count(dg, dw_before) AS n_next,
       CASE WHEN regr_count(dg, dw_before) >= 3 THEN regr_slope(dg, dw_before) END AS next_year
FROM l GROUP BY ALL"""

PUBLISHER_CONSENSUS = f"""
WITH {FACT_CTES},
f AS (SELECT * FROM all_facts WHERE country IS NOT NULL AND value_1k_bags IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY commodity, dataset, country, period, publisher ORDER BY release DESC) = 1)
SELECT commodity, dataset, country, period, count(*) AS n_publishers, median(value_1k_bags) AS value_1k_bags,
       min(value_1k_bags) AS low, max(value_1k_bags) AS high, max(release) AS latest_release FROM f GROUP BY ALL"""

TIDY_RETAIL_PRICES = f"""
WITH {CURRENT_GRID_CTES},
r AS (SELECT *, {_strip('cells[1]')} AS label, max(row_no) OVER (PARTITION BY file_id) AS last_row,
             max(CASE WHEN row_no = 4 THEN cells END) OVER (PARTITION BY file_id) AS hdr
      FROM grid WHERE dataset = 'retail_prices'),
notes AS (SELECT DISTINCT ON (file_id, digits) file_id, regexp_extract(label, '^([0-9]+)\\s', 1) AS digits,
                 regexp_replace(label, '^[0-9]+[\\s\\p{{Z}}]+', '') AS note
          FROM r WHERE row_no > 4 AND regexp_matches(label, '^[0-9]+[\\s\\p{{Z}}]')
            AND list_count(cells[2:]) = 0
          ORDER BY file_id, digits, row_no),
c AS (SELECT *, unnest(generate_series(2, len(hdr))) AS p FROM r WHERE row_no BETWEEN 5 AND last_row - 1),
v AS (SELECT *, regexp_extract(label, '[\\s\\p{{Z}}]([0-9]+)$', 1) AS mark,
             count(cells[p]) OVER (PARTITION BY file_id, row_no) AS n_filled
      FROM c WHERE hdr[p] IS NOT NULL)
SELECT publisher, commodity, release, regexp_replace(label, '[\\s\\p{{Z}}]+[0-9]+$', '') AS country, note,
       {_year('hdr[p]')} AS calendar_year, {_num('cells[p]')} AS retail_price_dollars_per_lb
FROM v LEFT JOIN notes ON notes.file_id = v.file_id AND notes.digits = v.mark WHERE n_filled > 0"""

CONSUMER_PRICE_BREAKDOWN = f"""
WITH m AS (SELECT g.publisher, g.commodity, g.release, g.calendar_year,
                  sum(price_paid_dollars_per_lb * exports_1k_bags) / sum(exports_1k_bags) AS grower_price,
                  sum(indicator_price_dollars_per_lb_ann * exports_1k_bags) / sum(exports_1k_bags) AS world_price
           FROM ({BUILD_GROWER_VS_INDICATOR}) g JOIN ({TIDY_PRODUCER_CALENDAR_EXPORTS}) e
             USING (publisher, commodity, release, country, calendar_year)
           WHERE price_paid_dollars_per_lb IS NOT NULL AND indicator_price_dollars_per_lb_ann IS NOT NULL
             AND exports_1k_bags > 0 GROUP BY ALL)
SELECT publisher, commodity, release, country, note, calendar_year, retail_price_dollars_per_lb AS retail_price,
       grower_price, world_price, grower_price / retail_price AS growers_part,
       (world_price - grower_price) / retail_price AS trade_part, (retail_price - world_price) / retail_price AS sellers_part
FROM ({TIDY_RETAIL_PRICES}) LEFT JOIN m USING (publisher, commodity, release, calendar_year)
WHERE retail_price_dollars_per_lb > 0"""

WORLD_SUPPLY_BALANCE = f"""
WITH months AS (
  SELECT publisher, commodity, release, country, dataset, value_1k_bags / 12 AS v,
         make_date(crop_year_beg, CASE harvest_group WHEN 'April' THEN 4 WHEN 'July' THEN 7 WHEN 'October' THEN 10 END, 1)
           + to_months(CAST(k AS INTEGER)) AS m
  FROM ({TIDY_PRODUCER_CROP_SHEETS}), range(12) AS r(k)
  WHERE country IS NOT NULL AND value_1k_bags IS NOT NULL AND dataset IN ('total_production', 'domestic_consumption')),
f AS (SELECT publisher, commodity, release, country, dataset, CAST(year(m) AS INTEGER) AS calendar_year, sum(v) AS v
      FROM months WHERE m IS NOT NULL GROUP BY ALL HAVING count(DISTINCT month(m)) = 12),
n AS (SELECT publisher, commodity, release, count(DISTINCT country) AS n FROM f GROUP BY ALL),
y AS (SELECT publisher, commodity, release, calendar_year, sum(CASE dataset WHEN 'total_production' THEN v END) AS p,
             sum(CASE dataset WHEN 'domestic_consumption' THEN v END) AS u, count(*) - count(DISTINCT country) AS both_known
      FROM f GROUP BY ALL)
SELECT publisher, commodity, release, calendar_year, p AS production_1k_bags, u AS producer_use_1k_bags,
       imports_1k_bags - coalesce(re_exports_1k_bags, 0) AS importer_use_1k_bags,
       p - u - importer_use_1k_bags AS surplus_1k_bags, n - both_known AS n_missing
FROM y JOIN n USING (publisher, commodity, release)
LEFT JOIN ({WORLD_TRADE_GAP}) USING (publisher, commodity, release, calendar_year)"""
