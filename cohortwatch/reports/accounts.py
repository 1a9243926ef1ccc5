"""Identity resolution: link accounts that belong to one person by shared email or username."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwatch.course import ASSIGNMENTS, STANDARD_PROGRAMME, Programme
from cohortwatch.functions.itemsets import has
from cohortwatch.functions.sql import count_true, exprs
from cohortwatch.operators.components import connected_components, relabel
from cohortwatch.operators.logs import union_all
from cohortwatch.operators.progress import with_deliveries
from cohortwatch.operators.skew import LookupTable
from cohortwatch.runtime import run_in_parallel, materialize, temporary_steps

HANDLE_COLUMNS = ("email", "username")


def linked_accounts(
    roster: DataFrame, assignments: DataFrame, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Return each account with its group's smallest id, size and number of distinct assignments submitted.

    Accounts are linked transitively by matching email or username, ignoring case and surrounding
    spaces. Connected components are computed on a graph whose nodes are the shared handles and whose
    edges are only the accounts that share both handles, so an email used by millions of accounts
    is a single node.
    """
    with temporary_steps() as retain:
        accounts_df = materialize(
            with_deliveries(_with_shared_handles(roster), assignments, programme),
            "accounts",
        )
        components_df = connected_components(
            accounts_df.selectExpr("email_owner AS a", "username_owner AS b")
        )
        account_nodes_df = retain(accounts_df).selectExpr(
            "id", "delivered", "coalesce(email_owner, username_owner) AS node"
        )
        linked_df = relabel(
            account_nodes_df.where("node IS NOT NULL"), "node", retain(components_df)
        )
        submitted_count_expr = count_true(
            f"bool_or({has('delivered', item)})"
            for item in programme.items(ASSIGNMENTS)
        )
        agg_exprs = exprs(
            "min(id) AS group_id",
            "count(*) AS group_size",
            f"{submitted_count_expr} AS group_assignments",
        )
        group_lookup = LookupTable.of(
            linked_df.groupBy("node").agg(*agg_exprs), "account-groups"
        )
        retain(group_lookup.rows)
    unlinked_df = account_nodes_df.where("node IS NULL").selectExpr(
        "id",
        "id AS group_id",
        "1L AS group_size",
        "size(delivered) AS group_assignments",
    )
    return union_all(
        [unlinked_df, group_lookup.onto(linked_df, "node").select(*unlinked_df.columns)]
    )


def _with_shared_handles(roster: DataFrame) -> DataFrame:
    """Return each `id` with `<handle>_owner`: the smallest id with the same handle, or null if it is not shared."""
    accounts_df = roster.selectExpr(
        "id",
        *(
            f"nullif(lower(trim({handle})), '') AS {handle}"
            for handle in HANDLE_COLUMNS
        ),
    )

    def build_owner_lookup(handle: str) -> LookupTable:
        agg_exprs = exprs(f"min(id) AS {handle}_owner", "count(*) AS n")
        handle_counts_df = (
            accounts_df.where(f"{handle} IS NOT NULL").groupBy(handle).agg(*agg_exprs)
        )
        return LookupTable.of(
            handle_counts_df.where("n > 1").drop("n"), f"shared-{handle}"
        )

    for handle, owner_lookup in zip(
        HANDLE_COLUMNS,
        run_in_parallel(roster.sparkSession, build_owner_lookup, HANDLE_COLUMNS),
    ):
        accounts_df = owner_lookup.onto(accounts_df, handle)
    return accounts_df.drop(*HANDLE_COLUMNS)
