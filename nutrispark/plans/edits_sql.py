"""Reference SQL (DuckDB dialect) for the edit-feed queries and the row checks."""

from __future__ import annotations

from nutrispark.catalog import MEASURE_COLUMNS
from nutrispark.plans.staging_sql import ENRICHED_CTE, WS

ACTION = f"lower(regexp_replace(action, '^{WS}+|{WS}+$', '', 'g'))"

LATE_EDITS_SQL = """SELECT edit_id, code, edited_at, max_before,
  (epoch_us(max_before) - epoch_us(edited_at)) / 3600000000.0 AS hours_late
FROM (SELECT *, max(edited_at) OVER (ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM (SELECT *, row_number() OVER () AS _ord FROM off_edits))
WHERE edited_at < max_before - INTERVAL 1 DAY"""

EDIT_HISTORY_SQL = f"""SELECT code, count(DISTINCT edit_id) AS edits, min(edited_at) AS first_edit,
  max(edited_at) AS last_edit, count(DISTINCT CASE WHEN {ACTION} = 'delete' THEN edit_id END) AS deletes,
  code IN (SELECT code FROM off_products) AS in_products
FROM off_edits GROUP BY code"""

DUPLICATE_CODES_SQL = """WITH per AS (
  SELECT code, count(*) AS rows, min(last_modified) AS first_modified, max(last_modified) AS last_modified
  FROM off_products GROUP BY code HAVING count(*) > 1),
d AS (SELECT code, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM off_products) GROUP BY code)
SELECT per.code, rows, distinct_rows, first_modified, last_modified FROM per JOIN d ON per.code = d.code"""

EDITS_DIFF_SQL = f"""WITH v AS (
  SELECT code, last_modified AS t, 0 AS p, row_number() OVER () AS tie, NULL AS action, 'product' AS origin
  FROM off_products
  UNION ALL
  SELECT code, edited_at, 1, edit_id, {ACTION}, 'edit'
  FROM (SELECT DISTINCT ON (edit_id) * FROM off_edits)),
w AS (SELECT code, arg_max(struct_pack(action := action, origin := origin), struct_pack(t := t, p := p, tie := tie)) AS win
      FROM v GROUP BY code),
after AS (SELECT code, win.origin AS origin FROM w WHERE win.action IS NULL OR win.action <> 'delete'),
before AS (SELECT DISTINCT code FROM off_products)
SELECT coalesce(a.code, b.code) AS code,
  CASE WHEN b.code IS NULL THEN 'added' WHEN a.code IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM after a FULL JOIN before b ON a.code = b.code
WHERE b.code IS NULL OR a.code IS NULL OR a.origin = 'edit'"""


def _reasons(*checks: tuple[str, str]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_filter([{parts}], lambda r: r IS NOT NULL)"


def _ean_ok(col: str) -> str:
    total = (f"list_sum(list_transform(range(1, length({col})), lambda i: "
             f"CAST(substr({col}, length({col}) - i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END))")
    return f"((10 - {total} % 10) % 10) = CAST(substr({col}, length({col}), 1) AS INTEGER)"


VALIDATE_OFF_PRODUCTS_SQL = f"""WITH r AS (SELECT *, row_number() OVER () - 1 AS row_index FROM off_products),
f AS (SELECT code, min(row_index) AS first_index FROM r GROUP BY code),
c AS (SELECT r.*, r.row_index > f.first_index AS repeated,
        regexp_full_match(r.code, '[0-9]{{12,13}}') AS fmt FROM r JOIN f ON r.code = f.code)
SELECT row_index, code, reasons FROM (
  SELECT row_index, code, {_reasons(
      ('code_format', 'NOT fmt'),
      ('code_check_digit', f'fmt AND NOT ({_ean_ok("code")})'),
      ('code_repeated', 'repeated'),
      ('no_name', 'coalesce(len(list_filter(product_name, lambda e: length(e.text) > 0)), 0) = 0'),
      ('no_nutriments', 'coalesce(len(nutriments), 0) = 0'),
      ('bad_amount', 'coalesce(len(list_filter(nutriments, lambda e: isnan(e.per_100g) OR e.per_100g < 0)), 0) > 0'),
  )} AS reasons FROM c) WHERE len(reasons) > 0"""

VALIDATE_USDA_FOODS_SQL = f"""WITH r AS (SELECT *, row_number() OVER () - 1 AS row_index FROM usda_foods),
f AS (SELECT fdc_id, min(row_index) AS first_index FROM r WHERE fdc_id IS NOT NULL GROUP BY fdc_id),
c AS (SELECT r.*, coalesce(r.row_index > f.first_index, false) AS repeated,
        list_transform(list_filter(r.food_nutrients, lambda e: e.nutrient.name = 'Energy'),
                       lambda e: e.nutrient.unit_name) AS units
      FROM r LEFT JOIN f ON r.fdc_id = f.fdc_id)
SELECT row_index, fdc_id, reasons FROM (
  SELECT row_index, fdc_id, {_reasons(
      ('null_id', 'fdc_id IS NULL'),
      ('repeated_id', 'repeated'),
      ('no_description', f"coalesce(regexp_replace(description, '^{WS}+|{WS}+$', '', 'g') = '', true)"),
      ('no_category', 'food_category IS NULL OR food_category.description IS NULL'),
      ('no_nutrients', 'coalesce(len(food_nutrients), 0) = 0'),
      ('energy_unit_conflict', "coalesce(list_contains(units, 'KCAL') AND list_contains(units, 'kJ'), false)"),
  )} AS reasons FROM c) WHERE len(reasons) > 0"""

OUTLIERS_SQL = ENRICHED_CTE + f"""SELECT source, food_id, reasons FROM (
  SELECT source, food_id, {_reasons(
      *[(f'{c}_negative', f'coalesce({c} < 0, false)') for c in sorted(MEASURE_COLUMNS)],
      ('energy_over_900', 'coalesce(energy_kcal > 900, false)'),
      ('macros_over_100', 'coalesce(protein_g + fat_g + carbohydrate_g + fiber_g > 100, false)'),
      ('density_over_100', 'coalesce(vitamin_density > 100, false)'),
  )} AS reasons FROM enriched) WHERE len(reasons) > 0"""


def name_from_text_sql(s: str) -> str:
    """The name rules for text that may hold JSON, as a DuckDB expression over column ``s``."""
    wrapped = f"((starts_with({s}, '[') AND ends_with({s}, ']')) OR (starts_with({s}, '{{') AND ends_with({s}, '}}')))"
    ok = f"({wrapped} AND json_valid({s}))"
    j = f"(CASE WHEN {ok} THEN CAST({s} AS JSON) END)"

    def pick(cond: str) -> str:
        return (f"list_filter(objs, lambda e: {cond} length(json_extract_string(e, '$.text')) > 0)[1]->>'text'")

    return f"""(CASE WHEN {s} IS NULL THEN NULL WHEN NOT {ok} THEN {s}
  WHEN json_type({j}) = 'OBJECT' THEN
    CASE WHEN json_exists({j}, '$.text') THEN json_extract_string({j}, '$.text')
         WHEN json_type({j}, '$.main') = 'VARCHAR' THEN json_extract_string({j}, '$.main')
         WHEN json_type({j}, '$.en') = 'VARCHAR' THEN json_extract_string({j}, '$.en') END
  ELSE (SELECT coalesce({pick("json_extract_string(e, '$.lang') = 'main' AND")},
                        {pick("json_extract_string(e, '$.lang') = 'en' AND")}, {pick("")})
        FROM (SELECT list_filter(TRY_CAST({j} AS JSON[]), lambda e: json_type(e) = 'OBJECT') AS objs))
  END)"""


PARSE_NAMES_SQL = f"""SELECT edit_id, {name_from_text_sql('product_name')} AS name
FROM (SELECT DISTINCT ON (edit_id) * FROM off_edits)"""


def _product_name_sql(col: str) -> str:
    def first(cond: str) -> str:
        return f"(list_filter({col}, lambda e: length(e.text) > 0 AND {cond})[1]).text"
    main, en, any_lang = first("e.lang = 'main'"), first("e.lang = 'en'"), first("true")
    return f"coalesce({main}, {en}, {any_lang})"


APPLIED_PRODUCTS_SQL = f"""WITH v AS (
  SELECT code, last_modified AS t, 0 AS p, row_number() OVER () AS tie, NULL AS action, 'product' AS origin,
    {_product_name_sql('product_name')} AS name, brands, categories_tags, nutriments
  FROM off_products
  UNION ALL
  SELECT code, edited_at, 1, edit_id, {ACTION}, 'edit', {name_from_text_sql('product_name')}, brands,
    categories_tags, nutriments
  FROM (SELECT DISTINCT ON (edit_id) * FROM off_edits)),
w AS (SELECT code, arg_max(struct_pack(action := action, origin := origin, name := name, brands := brands,
                                       categories_tags := categories_tags, nutriments := nutriments, t := t),
                           struct_pack(t := t, p := p, tie := tie)) AS win
      FROM v GROUP BY code)
SELECT code, win.name AS name, win.brands AS brands, win.categories_tags AS categories_tags,
  win.nutriments AS nutriments, win.t AS changed_at, win.origin AS origin
FROM w WHERE win.action IS NULL OR win.action <> 'delete'"""
