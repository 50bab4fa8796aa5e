"""Replay a stored table through a streaming load for backfills or restart testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.functions.sql import literal
from adloom.sinks.scratch import Scratch

WAVES = 3


def replay(
    df: DataFrame,
    arrival_expr: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_waves: int = WAVES,
) -> None:
    """Stream all rows unchanged, in roughly equal chunks (waves) ordered by the numeric `arrival_expr`.

    For each wave, a new query processes the available data and stops, so every wave after the first
    resumes from the previous query's checkpoint.
    """
    spark = df.sparkSession
    probabilities = [wave / num_waves for wave in range(1, num_waves)]
    bounds = df.selectExpr(f"double({arrival_expr}) AS arrival").approxQuantile(
        "arrival", probabilities, 0.01
    )
    wave_expr = " + ".join(
        ["0", *[f"int({arrival_expr} > {literal(bound)})" for bound in bounds]]
    )
    with Scratch(spark) as scratch:
        df.selectExpr("*", f"{wave_expr} AS wave").write.parquet(
            f"{scratch.path}/waiting", partitionBy="wave"
        )
        for wave in range(num_waves):
            if scratch.exists(f"waiting/wave={wave}"):
                scratch.move(f"waiting/wave={wave}", f"landed/{wave}")
                stream_df = spark.readStream.schema(df.schema).parquet(
                    f"{scratch.path}/landed/*"
                )
                build_writer(stream_df).trigger(
                    availableNow=True
                ).start().awaitTermination()
