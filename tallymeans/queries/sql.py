"""Shared fragments for the queries' reference SQL, in the DuckDB dialect.

The statements define the expected results and favor clarity over performance. They share no
logic with the Spark code, so the two implementations can be validated against each other.
"""

_PADDING = r"[ \t\n\x0B\f\r]*"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or null if invalid."""
    value = f"try_cast(regexp_extract({expr}, '^{_PADDING}({_DECIMAL}){_PADDING}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def numbers(fields: str) -> str:
    """Build SQL that parses a list of fields as doubles and drops invalid values.

    An unchanged list length means that every field was valid.
    """
    parsed = f"list_transform({fields}, lambda field: {number('field')})"
    return f"list_filter({parsed}, lambda x: x IS NOT NULL)"


def columns(vector: str, prefix: str) -> str:
    """Build a select list that expands a four-dimensional vector into named columns."""
    return ", ".join(f"{vector}[{i}] AS {prefix}{i}" for i in range(1, 5))


def mean(vector: str, dimensions: int = 4) -> str:
    """Build an aggregate expression for the element-wise mean of a vector column."""
    return "[" + ", ".join(f"avg({vector}[{i + 1}])" for i in range(dimensions)) + "]"


def printed(vector: str, separator: str) -> str:
    """Build SQL that formats a vector as a delimited string.

    Values use their shortest form, in scientific notation for nonzero magnitudes outside
    [0.001, 1e7).
    """
    mantissa, exponent = (
        f"split_part(abs(x)::VARCHAR, 'e', {part})" for part in (1, 2)
    )
    digits = f"trim(replace({mantissa}, '.', ''), '0')"
    power = f"coalesce(try_cast({exponent} AS INT), if(abs(x) < 1, -4, instr({mantissa}, '.') - 2))"
    fraction = f"coalesce(nullif({digits}[2:], ''), '0')"
    scientific = (
        f"concat(if(x < 0, '-', ''), {digits}[1], '.', {fraction}, 'E', {power})"
    )
    formatted = (
        f"if(x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7), x::VARCHAR, {scientific})"
    )
    return f"array_to_string(list_transform({vector}, lambda x: {formatted}), '{separator}')"


LABEL_SET = "coalesce(string_agg(DISTINCT nullif(label, ''), '+' ORDER BY nullif(label, '')), '')"
FIELDS = "string_split(rtrim(line, ','), ',')"
IS_BLANK = r"(line IS NULL OR regexp_full_match(line, '[ \t]*'))"

SPECIMENS = """(
    SELECT *, specimen_id AS id, [x1, x2, x3, x4] AS f FROM specimens
    WHERE isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4))"""

WIDE_POINTS = """(
    SELECT point_id AS id, list_filter(features, lambda x: isfinite(x)) AS f, label
    FROM wide_points WHERE len(features) = 32 AND len(f) = 32)"""

POINT_FIELDS = f"""(
    SELECT *, {numbers("fields[1:4]")} AS f, fields[5] AS label
    FROM (SELECT *, line_id AS id, {FIELDS} AS fields FROM point_lines))"""
VECTORS = f"(SELECT * FROM {POINT_FIELDS} WHERE len(f) = 4)"
LABELED_POINTS = f"(SELECT * FROM {VECTORS} WHERE len(fields) = 5)"

SAVED_MEMBERS = f"""(
    SELECT line_id AS id, round_no::INT AS round_no, try_cast(fields[1] AS INT) - 1 AS saved_no,
           {numbers("fields[2:5]")} AS f, fields[6] AS label
    FROM (SELECT *, {FIELDS} AS fields FROM assignment_lines)
    WHERE len(fields) = 6 AND fields[1] IN ('1', '2', '3') AND len(f) = 4)"""

SAVED_CENTROIDS = f"""(
    SELECT run_name, round_no::INT AS round_no, line_no::INT AS cluster_no,
           {numbers("fields[1:4]")} AS c, array_to_string(fields[5:], ',') AS labels
    FROM (SELECT *, string_split(line, ',') AS fields FROM centroid_lines)
    WHERE len(fields) > 4 AND len(c) = 4)"""

SAVED_MODEL = f"""(
    SELECT run_name AS model_name, cluster_no, c
    FROM (SELECT * FROM {SAVED_CENTROIDS} WHERE run_name = 'main' AND cluster_no BETWEEN 0 AND 2
          QUALIFY count(*) OVER (PARTITION BY round_no) = 3)
    QUALIFY round_no = max(round_no) OVER ())"""

SUPPLIED_MODELS = """(
    SELECT model_name, cluster_no::INT AS cluster_no, center AS c FROM start_centers)"""

SAVED_COUNTS = r"""(
    SELECT run_id, regexp_extract(line, shape, 1) AS word,
           try_cast(regexp_extract(line, shape, 2) AS BIGINT) AS n
    FROM (SELECT *, CASE style WHEN 'pair' THEN '(?s)^\((.*),([0-9]{1,15})\)$'
                               WHEN 'tab' THEN '(?s)^(.*)\t([0-9]{1,15})$' END AS shape
          FROM count_lines)
    WHERE regexp_matches(line, shape))"""

SPACE_SPLIT = (
    "if(line <> '' AND trim(line, ' ') = '', [], string_split(rtrim(line, ' '), ' '))"
)
WHITESPACE_SPLIT = (
    r"list_filter(regexp_split_to_array(line, '[ \t\r\n\f]'), lambda w: w <> '')"
)

TEXT = "(SELECT * REPLACE (coalesce(folder, '') AS folder) FROM text_lines)"
WORDS = f"(SELECT * EXCLUDE (line), unnest({WHITESPACE_SPLIT}) AS word FROM {TEXT})"
WORD_COUNTS = f"(SELECT word, count(*) AS n FROM {WORDS} GROUP BY word)"
SPACE_COUNTS = f"""(
    SELECT word, count(*) AS n FROM (SELECT unnest({SPACE_SPLIT}) AS word FROM text_lines)
    GROUP BY word)"""


def top_ten_words(counts: str, partition_by: str = "NULL") -> str:
    """Build a subquery for the ten most frequent words per group, with their rank in ``place``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY n DESC, word DESC)::INT AS place
        FROM {counts} QUALIFY place <= 10)"""


def cross_join_models(points: str, *model_names: str) -> str:
    """Build a subquery that cross joins the points with the given model names."""
    return f"(SELECT *, unnest({list(model_names)}) AS model_name FROM {points})"


def distances(points: str, centers: str = SUPPLIED_MODELS) -> str:
    """Build a subquery that joins each point to every center ``c`` on ``model_name``.

    ``place`` ranks each point's centers by distance.
    """
    return f"""(
        SELECT *, list_distance(f, c) AS distance, distance * distance AS squared_distance,
               row_number() OVER (PARTITION BY model_name, id ORDER BY distance, cluster_no)::INT
                   AS place
        FROM {points} JOIN {centers} USING (model_name))"""


def members(points: str, centers: str = SUPPLIED_MODELS) -> str:
    """Build a subquery that assigns each point to the nearest center for its ``model_name``."""
    return (
        f"(SELECT * EXCLUDE (place) FROM {distances(points, centers)} WHERE place = 1)"
    )


def specimen_members(*model_names: str) -> str:
    """Build a subquery that assigns each specimen to its nearest center in each given model."""
    return members(cross_join_models(SPECIMENS, *model_names))


def supplied_centers(*model_names: str) -> str:
    """Build a subquery that selects the centers of the given models."""
    return f"(SELECT * FROM {SUPPLIED_MODELS} WHERE model_name IN {list(model_names)})"


MAX_SHIFT_RULE = "max(move) OVER fit <= 0.01 * sqrt(4 * count(*) OVER fit)"
TOTAL_SHIFT_RULE = "sum(move * move) OVER fit <= 1e-6"


def lloyd(
    points: str,
    init_centers: str,
    stopping_rule: str,
    dimensions: int = 4,
    empty: str = "live.c",
) -> str:
    """Build a recursive ``WITH`` clause that runs Lloyd's algorithm for each ``model_name``.

    Defines the CTEs ``points``, ``rounds`` (all iterations, including the initial centers) and
    ``fitted`` (the final iteration). The last two have the columns
    ``model_name, round_no, cluster_no, previous, c, n, move, converged``. ``empty`` is the SQL
    expression for the new center of an empty cluster.
    """
    return f"""
    WITH RECURSIVE points AS MATERIALIZED {points},
    rounds AS (
        SELECT model_name, 0 AS round_no, cluster_no, c AS previous, c, 0::BIGINT AS n,
               0::DOUBLE AS move, false AS converged
        FROM {init_centers}
        UNION ALL (
            WITH live AS (
                SELECT model_name, round_no AS done, cluster_no, c FROM rounds
                WHERE NOT converged AND round_no < 100),
            means AS (
                SELECT model_name, cluster_no, count(*) AS n, {mean("f", dimensions)} AS mean
                FROM {members("(SELECT model_name, id, f FROM points)", "live")} GROUP BY ALL),
            moved AS (
                SELECT model_name, done + 1, cluster_no, live.c AS previous,
                       coalesce(mean, {empty}) AS center, coalesce(n, 0),
                       list_distance(previous, center) AS move
                FROM live LEFT JOIN means USING (model_name, cluster_no))
            SELECT *, {stopping_rule} FROM moved WINDOW fit AS (PARTITION BY model_name))),
    fitted AS (SELECT * FROM rounds QUALIFY round_no = max(round_no) OVER (PARTITION BY model_name))
    """


def fit_specimens(stopping_rule: str, *model_names: str) -> str:
    """Build the :func:`lloyd` clause for the specimens, initialized from supplied models."""
    return lloyd(
        cross_join_models(SPECIMENS, *model_names),
        supplied_centers(*model_names),
        stopping_rule,
    )


# Each point's cluster assignment per iteration, with that cluster's updated center c.
# Requires the CTEs defined by lloyd().
HISTORY = """(
    SELECT *, cluster_no <> lag(cluster_no) OVER (PARTITION BY id ORDER BY round_no) AS moved
    FROM (SELECT * FROM points JOIN rounds USING (model_name) WHERE round_no > 0
          QUALIFY row_number() OVER (
              PARTITION BY round_no, id ORDER BY list_distance(f, previous), cluster_no) = 1))"""
