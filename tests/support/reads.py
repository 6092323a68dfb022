"""Context managers that collect Spark stage metrics: input records and shuffle write bytes."""

from pyspark.sql import SparkSession


class RowsRead:
    """Set `count` on exit to the total input records of the stages run in the `with` block."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext._jsc.sc()
        self._no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def _stages(self):
        """Return all stages recorded so far, most recent first."""
        self._context.listenerBus().waitUntilEmpty()
        stages = self._context.statusStore().stageList(
            [], False, False, self._no_quantiles, []
        )
        return (stages.apply(index) for index in range(stages.size()))

    def __enter__(self) -> "RowsRead":
        self._last_before = next((stage.stageId() for stage in self._stages()), -1)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.count = 0
        for stage in self._stages():
            if stage.stageId() <= self._last_before:
                break
            self.count += self._measure(stage)

    def _measure(self, stage) -> int:
        return stage.inputRecords()


class ShuffleBytesTracker(RowsRead):
    """Set `count` on exit to the total shuffle bytes written in the `with` block."""

    def _measure(self, stage) -> int:
        return stage.shuffleWriteBytes()
