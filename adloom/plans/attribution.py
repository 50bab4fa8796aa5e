"""Conversion attribution using last-touch and multi-touch (Markov chain) models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, udf

from adloom.functions.dates import DateRange, calendar_date
from adloom.functions.sql import case_when
from adloom.operators.frames import aggregate, stack, with_columns
from adloom.operators.keys import join_skewed, semi_join
from adloom.operators.timelines import as_of_join, with_adjacent_states

LOOKBACK_HOURS = 24
USER_KEY = ("account_id", "user_id")
IS_TOUCH = "event_type IN ('impression', 'click') AND user_id IS NOT NULL"
IS_CONVERSION = "event_type = 'conversion'"


def attribute_last_touch(events: DataFrame) -> DataFrame:
    """Attribute each conversion to the user's last click in the lookback window, or else the last impression."""
    return attribute_conversions(select_conversions(events), events)


def select_conversions(events: DataFrame) -> DataFrame:
    """Select conversion events with the columns carried into the attribution output."""
    return events.filter(IS_CONVERSION).selectExpr(
        "event_id AS conversion_id",
        *USER_KEY,
        "event_time",
        "action_type",
        "action_value",
    )


def attribute_conversions(conversions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each distinct conversion with its `attribution` type and its attributed touch from `events`.

    Touches from non-converting users are filtered out first. The rest are matched with an as-of
    join, which avoids pairing each conversion with all of a user's touches.
    """
    touches = events.filter(IS_TOUCH).selectExpr(
        *USER_KEY,
        "event_time",
        "event_id",
        "campaign_id",
        "ad_group_id",
        "event_type = 'click' AS is_click",
    )
    touch_struct = "struct(event_time, event_id AS touch_id, campaign_id, ad_group_id)"
    converter_touches = semi_join(touches, conversions, USER_KEY).distinct()
    clicks_and_views = converter_touches.selectExpr(
        *USER_KEY,
        "event_time",
        f"if(is_click, {touch_struct}, NULL) AS click",
        f"if(is_click, NULL, {touch_struct}) AS view",
    )

    def apply_lookback(column: str) -> str:
        return f"if(event_time - {column}.event_time <= INTERVAL {LOOKBACK_HOURS} HOURS, {column}, NULL)"

    last_touches = as_of_join(
        conversions.distinct(), clicks_and_views, USER_KEY, "event_time"
    )
    attribution_type = case_when(
        {"1d_click": "click IS NOT NULL", "1d_view": "view IS NOT NULL"},
        otherwise="none",
    )
    touch_exprs = [
        f"coalesce(click, view).{name} AS {name}"
        for name in ("touch_id", "campaign_id", "ad_group_id")
    ]
    attributed = with_columns(
        last_touches, click=apply_lookback("click"), view=apply_lookback("view")
    )
    return attributed.selectExpr(
        *conversions.columns, f"{attribution_type} AS attribution", *touch_exprs
    )


def aggregate_attributed_actions(
    attributions: DataFrame, period: DateRange
) -> DataFrame:
    """Aggregate `attribute_last_touch` output into post-click and post-view actions per ad group, day and type.

    Each action is counted on the conversion date, under the ad group of its attributed touch.
    """
    attributed = attributions.filter(
        f"attribution <> 'none' AND {period.holds_time('event_time')}"
    )
    return aggregate(
        with_columns(attributed, date=calendar_date("event_time")),
        ["account_id", "campaign_id", "ad_group_id", "date", "action_type"],
        actions="count(*)",
        post_click="count_if(attribution = '1d_click')",
        post_view="count_if(attribution = '1d_view')",
        action_value="coalesce(sum(action_value), 0)",
    )


def count_network_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between networks per account, up to each user's first conversion.

    A null `source` marks the start of a path. A null `destination` marks its end, whether `converted` or not.
    """
    sort_key = "struct(event_time, event_id)"
    conversions = events.filter(f"{IS_CONVERSION} AND user_id IS NOT NULL")
    touches = events.filter(f"{IS_TOUCH} AND network IS NOT NULL")
    path_touches = (
        join_skewed(
            touches,
            aggregate(conversions, USER_KEY, converted_at=f"min({sort_key})"),
            USER_KEY,
            "left",
        )
        .filter(f"converted_at IS NULL OR {sort_key} < converted_at")
        .selectExpr(
            *USER_KEY,
            "converted_at IS NOT NULL AS converted",
            "event_time",
            "event_id",
            "network",
        )
    )
    with_adjacent = with_adjacent_states(
        path_touches.distinct(), USER_KEY, "event_time", "event_id", "network"
    )
    incoming_edge = {"source": "previous", "destination": "network"}
    exit_edge = {"source": "network", "destination": "NULL"}
    transitions = stack(with_adjacent, [incoming_edge, exit_edge]).filter(
        "destination IS NOT NULL OR following IS NULL"
    )
    return aggregate(
        transitions,
        ["account_id", "source", "destination", "converted"],
        moves="count(*)",
    )


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Compute the relative drop in each account's conversion probability when a network is removed.

    The transitions define one Markov chain per account. Its size depends only on the number of networks,
    so each chain is solved exactly within a single task.
    """
    chains = aggregate(
        count_network_transitions(events),
        ["account_id"],
        paths="sum(moves) FILTER (WHERE source IS NULL)",
        chain="collect_list(struct(source, destination, converted, moves))",
    )
    probabilities = chains.select(
        "account_id", "paths", inline(_conversion_probabilities(col("chain")))
    )
    effect_expr = "1 - try_divide(p_without, p_convert) AS removal_effect"
    return probabilities.selectExpr(
        "account_id", "network", "paths", "p_convert", "p_without", effect_expr
    )


def _conversion_probabilities(chain: Column) -> Column:
    """Compute a chain's overall conversion probability with and without each network."""

    # The UDF is self-contained, so executors can run it without having this package installed.
    def solve_chain(transitions: list) -> list[tuple[str, float, float]]:
        import numpy as np

        networks = sorted({transition["source"] for transition in transitions} - {None})
        index = {state: position for position, state in enumerate([None, *networks])}
        counts = np.zeros((len(index), len(index)))
        conversions = np.zeros(len(index))
        row_totals = np.zeros(len(index))
        for transition in transitions:
            source = index[transition["source"]]
            row_totals[source] += transition["moves"]
            if transition["destination"] is not None:
                counts[source, index[transition["destination"]]] += transition["moves"]
            elif transition["converted"]:
                conversions[source] += transition["moves"]

        fundamental_matrix = np.linalg.inv(
            np.eye(len(index)) - counts / row_totals[:, None]
        )
        p_convert = fundamental_matrix @ (conversions / row_totals)
        p_visit = fundamental_matrix[0] / np.diag(fundamental_matrix)
        # A converting path either never visits a network, or visits it and converts from that state.
        p_without = np.clip(p_convert[0] - p_visit * p_convert, 0, None)
        return [
            (
                name,
                float(p_convert[0].round(14)),
                float(p_without[index[name]].round(14)),
            )
            for name in networks
        ]

    return udf(
        solve_chain,
        "ARRAY<STRUCT<network: STRING, p_convert: DOUBLE, p_without: DOUBLE>>",
        useArrow=True,
    )(chain)
