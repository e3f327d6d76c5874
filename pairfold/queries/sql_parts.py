"""Common table expressions (CTEs) used to build the queries' `*_SQL` statements."""

from __future__ import annotations


def nan_as_null(expr: str) -> str:
    """Convert NaN to null via text, as DuckDB may fold `isnan` to false from Parquet statistics."""
    return f"CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END"


PAIR_COLUMNS = (
    "least(drug_a_id, drug_b_id) AS drug_lo, greatest(drug_a_id, drug_b_id) AS drug_hi"
)
SYNERGY_OR_NULL = f"{nan_as_null('synergy')} AS synergy"
FINITE_SYNERGY = f"CASE WHEN NOT isinf(synergy) THEN {nan_as_null('synergy')} END"


def build_query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def valid_rows_cte(
    source: str = "combinations",
    drug_table: str = "drug_features",
    cell_line_table: str = "cell_line_features",
    name: str = "valid",
) -> str:
    """Build a CTE of valid experiments with their canonical drug pair."""
    return f"""{name} AS MATERIALIZED (
        SELECT *, {PAIR_COLUMNS} FROM {source}
        WHERE drug_a_id <> drug_b_id
          AND drug_a_id IN (SELECT smiles FROM {drug_table})
          AND drug_b_id IN (SELECT smiles FROM {drug_table})
          AND cell_line_id IN (SELECT name FROM {cell_line_table}))"""


def ranked_cell_lines_cte(source: str = "valid") -> str:
    return f"""ranked_cell_lines AS (
        SELECT row_number() OVER (ORDER BY count(*) DESC, cell_line_id)::INT AS place,
               cell_line_id, count(*) AS freq
        FROM {source} WHERE cell_line_id IS NOT NULL GROUP BY cell_line_id)"""


def kept(limit: int | None) -> str:
    """Build the `kept` CTE: valid rows for the `limit` most frequent cell lines (all if unset)."""
    condition = f"place <= {limit}" if limit else "true"
    return f"""{ranked_cell_lines_cte()},
    kept AS MATERIALIZED (
        SELECT * FROM valid
        WHERE cell_line_id IN (SELECT cell_line_id FROM ranked_cell_lines WHERE {condition}))"""


def balanced_folds_cte(
    name: str,
    sizes_query: str,
    tiebreaker: str,
    n_folds: int,
    scope: str = "0",
    initial_loads: str | None = None,
) -> str:
    """Build CTEs that greedily assign each group in `sizes_query` to the smallest `fold`."""
    smallest_fold = "list_position(loads, list_min(loads))"
    return f"""{name}_queue AS MATERIALIZED (
        SELECT *, {scope} AS scope,
               row_number() OVER (PARTITION BY {scope} ORDER BY n_rows DESC, {tiebreaker}) AS turn
        FROM ({sizes_query})),
    {name}_steps(scope, turn, fold, loads) AS (
        SELECT DISTINCT scope, 0::BIGINT, 0, {initial_loads or [0] * n_folds}::BIGINT[] FROM {name}_queue
        UNION ALL
        SELECT q.scope, q.turn, {smallest_fold},
               list_transform(loads, lambda n, i: n + if(i = {smallest_fold}, q.n_rows, 0))
        FROM {name}_steps s JOIN {name}_queue q ON q.scope = s.scope AND q.turn = s.turn + 1),
    {name} AS MATERIALIZED (
        SELECT q.* EXCLUDE (scope, turn), s.fold
        FROM {name}_queue q JOIN {name}_steps s USING (scope, turn))"""


PAIR_TIEBREAKER = "drug_lo DESC, drug_hi DESC"


def pair_folds_cte(source: str, n_folds: int) -> str:
    """Build the CTEs `pair_folds` (one row per pair) and `folded` (rows with their pair's fold)."""
    sizes_query = (
        f"SELECT drug_lo, drug_hi, count(*) AS n_rows FROM {source} GROUP BY ALL"
    )
    return f"""{balanced_folds_cte("pair_folds", sizes_query, PAIR_TIEBREAKER, n_folds)},
    folded AS MATERIALIZED (
        SELECT r.*, fold FROM {source} r JOIN pair_folds USING (drug_lo, drug_hi))"""


def mirrored_rows_cte(source: str) -> str:
    """Build the `both_orders` CTE: each row plus a `mirrored` copy with the drugs swapped."""
    return f"""both_orders AS (
        SELECT *, false AS mirrored FROM {source}
        UNION ALL
        SELECT * REPLACE (drug_b_id AS drug_a_id, drug_a_id AS drug_b_id), true FROM {source})"""


def feature_vector_expr(key: str) -> str:
    """Build an expression for all non-key columns as a list of doubles, with NaN as null."""
    return f"list_value(UNPACK({nan_as_null(f'COLUMNS(* EXCLUDE ({key}))')}))::DOUBLE[]"


def vectors(
    drug_table: str = "drug_features", cell_line_table: str = "cell_line_features"
) -> str:
    """Build the `vectors` CTE with `kind`, `entity_id` and `features` for every entity."""
    return f"""vectors AS MATERIALIZED (
        SELECT 'drug' AS kind, smiles AS entity_id, {feature_vector_expr("smiles")} AS features FROM {drug_table}
        UNION SELECT 'cell_line', name, {feature_vector_expr("name")} FROM {cell_line_table})"""


def feature_columns_query(table: str, key: str) -> str:
    """Build a query for the `column_name` and 1-based `pos` of each feature in a table."""
    return f"""SELECT column_name, row_number() OVER (ORDER BY ordinal_position) AS pos
        FROM information_schema.columns WHERE table_name = '{table}' AND column_name <> '{key}'"""


FEATURE_CATALOG_CTE = f"""catalog AS (
    SELECT *, role_name || '_' || column_name AS feature FROM (
        SELECT unnest(['drug_a', 'drug_b']) AS role_name, *
        FROM ({feature_columns_query("drug_features", "smiles")})
        UNION ALL SELECT 'gene', * FROM ({feature_columns_query("cell_line_features", "name")})))"""


def entity_roles_cte(source: str) -> str:
    """Build the `mentions` CTE: rows exploded by role, with `role_name`, `kind` and `entity_id`."""
    return f"""mentions AS (
        SELECT *, unnest(['drug_a', 'drug_b', 'gene']) AS role_name,
               unnest(['drug', 'drug', 'cell_line']) AS kind,
               unnest([drug_a_id, drug_b_id, cell_line_id]) AS entity_id
        FROM {source})"""


def feature_profile_cte(source: str, since: str = "0") -> str:
    """Build the CTEs `role_values` (one row per role, entity and feature) and `profile`.

    Requires the `vectors` CTE.
    """
    return f"""{entity_roles_cte(source)},
    role_values AS MATERIALIZED (
        SELECT role_name, since, n_rows, generate_subscripts(features, 1) AS pos,
               unnest(features) AS v
        FROM (SELECT role_name, kind, entity_id, min({since}) AS since, count(*) AS n_rows
              FROM mentions GROUP BY ALL)
        JOIN vectors USING (kind, entity_id)),
    profile AS MATERIALIZED (
        SELECT role_name, pos, count(*) AS n_entities, count(*) - count(v) AS n_missing,
               min(v) AS min_value, max(v) AS max_value,
               count(*) > count(v) OR min(v) <> max(v) AS varies
        FROM role_values GROUP BY ALL)"""


FIRST_VARIATION_CTE = """first_variation AS (
    SELECT role_name, pos, min(since) AS since FROM (
        SELECT * FROM role_values WINDOW so_far AS (PARTITION BY role_name, pos ORDER BY since)
        QUALIFY v IS NULL OR min(v) OVER so_far <> max(v) OVER so_far)
    GROUP BY ALL)"""


def matrix(source: str) -> str:
    """Build the `matrix` CTE: rows with the non-constant features of each role.

    The `features` column concatenates the features of all three roles.
    """

    def non_constant_features_expr(role: str, alias: str) -> str:
        positions_query = f"""SELECT list(pos ORDER BY pos) FROM profile
                        WHERE role_name = '{role}' AND varies"""
        return f"list_select({alias}.features, coalesce(({positions_query}), [])) AS {role}_part"

    return f"""matrix AS (
        SELECT *, list_concat(drug_a_part, drug_b_part, gene_part) AS features FROM (
            SELECT r.*, {non_constant_features_expr("drug_a", "a")}, {non_constant_features_expr("drug_b", "b")}, {non_constant_features_expr("gene", "c")}
            FROM {source} r
            JOIN vectors a ON a.kind = 'drug' AND a.entity_id = drug_a_id
            JOIN vectors b ON b.kind = 'drug' AND b.entity_id = drug_b_id
            JOIN vectors c ON c.kind = 'cell_line' AND c.entity_id = cell_line_id))"""


VALIDITY_FLAGS_CTE = """flagged AS (
    SELECT *, known_a AND known_b AND known_c AND NOT self_pair AS is_valid FROM (
        SELECT *, coalesce(drug_a_id = drug_b_id, false) AS self_pair,
               coalesce(drug_a_id IN (SELECT smiles FROM drug_features), false) AS known_a,
               coalesce(drug_b_id IN (SELECT smiles FROM drug_features), false) AS known_b,
               coalesce(cell_line_id IN (SELECT name FROM cell_line_features), false) AS known_c
        FROM combinations))"""

LATEST_MESSAGES_CTE = """latest AS (
    SELECT * EXCLUDE (message_id, sent_at) FROM combination_feed
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY sent_at DESC, message_id DESC) = 1)"""

DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM combination_feed)"
