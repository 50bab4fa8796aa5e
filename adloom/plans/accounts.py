"""Filter active advertising accounts and resolve their manager hierarchy."""

from pyspark.sql import DataFrame

from adloom.functions.sql import case_when, is_in
from adloom.operators.hierarchy import resolve_ancestors, aggregate_subtrees
from adloom.operators.keys import join_skewed, semi_join
from adloom.sinks.scratch import Scratch

# Account statuses for which the platform serves no reports.
INACTIVE_STATUSES = ("CANCELED", "CLOSED", "SUSPENDED")
RESOURCE_PREFIX = "customers/"
_IS_ACTIVE = f"NOT manager AND NOT {is_in('status', INACTIVE_STATUSES)}"


def filter_active_accounts(accounts: DataFrame) -> DataFrame:
    """Return the non-manager accounts whose status is neither null nor inactive."""
    return accounts.filter(_IS_ACTIVE).selectExpr(
        "account_id",
        f"coalesce(substr(client_customer, {len(RESOURCE_PREFIX) + 1}), '') AS client_id",
        "descriptive_name AS client_name",
        "currency_code",
        "status",
    )


def filter_by_active_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the rows whose `account_id` belongs to an active account.

    Account ids are unique in `accounts`, so an inner join is safe. A semi join would prevent Spark
    from pruning the unused nested fields of pages.
    """
    return join_skewed(
        df, accounts.filter(_IS_ACTIVE).select("account_id"), ["account_id"]
    )


def build_manager_edges(accounts: DataFrame) -> DataFrame:
    """Return each account as `node` with its manager as `parent`, which is null if the manager is not listed."""
    parent_lookup = accounts.selectExpr(
        "account_id AS manager_id", "account_id AS parent"
    )
    return accounts.join(parent_lookup, "manager_id", "left").selectExpr(
        "account_id AS node", "parent"
    )


def resolve_tree(accounts: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each account's top-level manager and depth in the hierarchy.

    `state` is 'rooted' if the top-level account has no manager, 'orphan' if its manager is not in
    `accounts`, and 'cycle' if the manager chain contains a cycle. For cycles, `top_id` and `depth` are null.
    """
    roots = accounts.filter("manager_id IS NULL").selectExpr(
        "account_id AS ancestor", "true AS is_root"
    )
    paths = resolve_ancestors(build_manager_edges(accounts), scratch).join(
        roots, "ancestor", "left"
    )
    state_expr = case_when(
        {"cycle": "NOT ends", "rooted": "is_root"}, otherwise="orphan"
    )
    return paths.selectExpr(
        "node AS account_id",
        f"{state_expr} AS state",
        "if(ends, ancestor, NULL) AS top_id",
        "int(if(ends, steps, NULL)) AS depth",
    )


def roll_up_to_managers(
    accounts: DataFrame, account_totals: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count each manager's active clients at any depth and sum their totals, per currency.

    `account_totals` has one row per `account_id` and the columns to sum; missing totals default to 0.
    """
    metric_columns = [name for name in account_totals.columns if name != "account_id"]
    clients = accounts.filter(f"{_IS_ACTIVE} AND manager_id IS NOT NULL")
    amounts = (
        clients.join(account_totals, "account_id", "left")
        .selectExpr(
            "manager_id AS node", "currency_code", "1L AS accounts", *metric_columns
        )
        .fillna(0, metric_columns)
    )
    # Amounts start at the direct manager, so leaf accounts can be excluded from the traversal.
    edges = semi_join(
        build_manager_edges(accounts),
        accounts.selectExpr("manager_id AS node"),
        ["node"],
    )
    rolled_up = aggregate_subtrees(
        scratch.stage(edges), amounts, ["currency_code"], scratch
    )
    managers = accounts.filter("manager").selectExpr("account_id AS node")
    return rolled_up.join(managers, "node", "left_semi").withColumnRenamed(
        "node", "manager_id"
    )
