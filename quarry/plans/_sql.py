"""SQL fragments for the DuckDB statements that state what jobs return.

``java_split`` splits like Java's ``String.split`` on one literal character:
trailing empty tokens dropped, an empty text gives one empty token.
"""


def java_split(col: str, delim_sql: str) -> str:
    return (
        f"CASE WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, {delim_sql}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, {delim_sql}), {delim_sql}) END"
    )


def strict_int(expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def log_time_valid(expr: str) -> str:
    return (
        f"(regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND try_strptime({expr}, '%d/%m/%Y:%H:%M:%S') IS NOT NULL)"
    )


# Access-log lines with their fields (``f``, 1-based in DuckDB).
LOG_FIELDS = f"SELECT line_id, line, {java_split('line', "' '")} AS f FROM access_log_lines"

# Valid order lines: line_id, id, pid, amount, amount_text.
VALID_ORDERS = f"""
SELECT line_id, f[1] AS id, f[2] AS pid, {strict_int('f[3]')} AS amount, f[3] AS amount_text
FROM (SELECT line_id, {java_split('line', 'chr(9)')} AS f FROM order_file_lines)
WHERE len(f) >= 3 AND {strict_int('f[3]')} IS NOT NULL
"""

# Catalog lines that parse: line_id, pid, pname.
VALID_PRODUCTS = f"""
SELECT line_id, f[1] AS pid, f[2] AS pname
FROM (SELECT line_id, {java_split('line', 'chr(9)')} AS f FROM product_file_lines)
WHERE len(f) >= 2
"""

# One name per pid: the latest catalog line wins.
CATALOG = f"SELECT pid, arg_max(pname, line_id) AS pname FROM ({VALID_PRODUCTS}) GROUP BY pid"

# Valid traffic records: line_id, phone, up, down, total.
VALID_FLOW = f"""
SELECT line_id, phone, up, down, up + down AS total FROM (
  SELECT line_id, f[2] AS phone,
         {strict_int('f[len(f) - 2]', 'BIGINT')} AS up,
         {strict_int('f[len(f) - 1]', 'BIGINT')} AS down
  FROM (SELECT line_id, {java_split('line', 'chr(9)')} AS f FROM flow_lines)
  WHERE len(f) >= 6
) WHERE up IS NOT NULL AND down IS NOT NULL
"""

# Valid site hits: line_id, hits, site.
VALID_HITS = f"""
SELECT line_id, {strict_int('f[1]', 'BIGINT')} AS hits, f[2] AS site
FROM (SELECT line_id, {java_split('line', "' '")} AS f FROM site_hit_lines)
WHERE len(f) >= 2 AND {strict_int('f[1]', 'BIGINT')} IS NOT NULL
"""
