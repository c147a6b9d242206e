"""DuckDB SQL equivalents of the ``campaign`` queries. Trees are traversed with recursive CTEs."""

from nextpick.plans.campaign import FEATURES, NUMERIC_FEATURES, CATEGORICAL_FEATURES

_VALIDATED_CALLS_CTE = f"""checked AS (
    SELECT *, CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
           {" + ".join(f"CAST({name} IS NULL AS INT)" for name in FEATURES)} AS n_missing
    FROM campaign_calls
)"""


def _frequency_index_sql(table: str, columns: list[str]) -> str:
    return f"""
SELECT column_name, category, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS INT) AS category_idx
FROM (UNPIVOT {table} ON {", ".join(columns)} INTO NAME column_name VALUE category) GROUP BY column_name, category"""


def _feature_value_sql(name: str) -> str:
    if name in CATEGORICAL_FEATURES:
        return f"(SELECT category_idx FROM ranks WHERE column_name = '{name}' AND category = {name})"
    return name


_LEAF_ASSIGNMENT_CTES = """paths AS (
    SELECT *, '' AS turns, CAST([] AS VARCHAR[]) AS tests FROM tree_nodes WHERE node_no = 1
    UNION ALL
    SELECT child.*, parent.turns || child.node_no % 2, list_append(parent.tests, parent.feature || CASE
        WHEN parent.kind = 'number' THEN printf(' %s %.1f', if(child.node_no % 2 = 0, '<=', '>'), parent.threshold)
        ELSE if(child.node_no % 2 = 0, ' in [', ' not in [')
             || coalesce(array_to_string(parent.left_values, ','), '') || ']'
    END)
    FROM paths parent JOIN tree_nodes child ON child.tree_no = parent.tree_no AND child.node_no // 2 = parent.node_no
    WHERE parent.kind <> 'leaf'
),
leaves AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY tree_no ORDER BY turns) - 1 AS INT) AS leaf_no,
           CAST(row_number() OVER (ORDER BY tree_no, turns) - 1 AS INT) AS slot
    FROM paths WHERE kind = 'leaf'
),
walks AS (
    SELECT call_id, tree_no, node_no FROM campaign_calls, tree_nodes WHERE node_no = 1
    UNION ALL
    SELECT call_id, tree_no, 2 * node_no + CASE
        WHEN kind = 'number' AND CASE feature {numbers} END <= threshold THEN 0
        WHEN kind = 'category' AND list_contains(left_values, CASE feature {texts} END) THEN 0
        ELSE 1 END
    FROM walks JOIN tree_nodes USING (tree_no, node_no) JOIN campaign_calls USING (call_id) WHERE kind <> 'leaf'
),
reached AS (SELECT call_id, slot, leaf_weight FROM walks JOIN leaves USING (tree_no, node_no))""".format(
    numbers=" ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_FEATURES),
    texts=" ".join(f"WHEN '{name}' THEN {name}" for name in CATEGORICAL_FEATURES),
)

_NUMERIC_TERMS = " + ".join(
    f"CAST({name} AS DOUBLE) * weights[{k}][1]"
    for k, name in enumerate(NUMERIC_FEATURES, 1)
)

CAMPAIGN_CSV_INGEST = f"""WITH {_VALIDATED_CALLS_CTE}
SELECT call_id, job, y, label, n_missing,
       CASE WHEN label IS NULL THEN 'bad_label' WHEN n_missing > 0 THEN 'missing_feature' ELSE 'ok' END AS status
FROM checked"""

CATEGORY_STRING_INDEX = _frequency_index_sql(
    "campaign_calls", [*CATEGORICAL_FEATURES, "y"]
)

CAMPAIGN_FEATURE_VECTORS = f"""WITH {_VALIDATED_CALLS_CTE},
used AS (SELECT * FROM checked WHERE label IS NOT NULL AND n_missing = 0),
ranks AS ({_frequency_index_sql("used", CATEGORICAL_FEATURES)})
SELECT call_id, label, CAST([{", ".join(map(_feature_value_sql, FEATURES))}] AS DOUBLE[]) AS features FROM used"""

TREE_LEAF_FEATURES = f"""WITH RECURSIVE {_LEAF_ASSIGNMENT_CTES}
SELECT call_id, (SELECT CAST(count(*) AS INT) FROM leaves) AS n_slots, list(slot ORDER BY slot) AS slots
FROM reached GROUP BY call_id"""

TREE_LEAF_RULES = f"""WITH RECURSIVE {_LEAF_ASSIGNMENT_CTES}
SELECT tree_no, leaf_no, slot, coalesce(array_to_string(tests, ' and '), '') AS rule, leaves.leaf_weight AS weight,
       count(call_id) AS n_calls, count(*) FILTER (y = 'yes') AS n_yes
FROM leaves LEFT JOIN (reached JOIN campaign_calls USING (call_id)) USING (slot) GROUP BY ALL"""

TREE_LR_BATCH_SCORE = f"""WITH RECURSIVE {_LEAF_ASSIGNMENT_CTES},
from_trees AS (SELECT call_id, sum(leaf_weight) AS total FROM reached GROUP BY call_id)
SELECT call_id,
       total + bias[1] + {_NUMERIC_TERMS} AS margin,
       1 / (1 + exp(-margin)) AS probability, CAST(margin > 0 AS INT) AS prediction
FROM campaign_calls JOIN from_trees USING (call_id), net_layers WHERE net = 'campaign'"""
