"""Build coaching prompts and have a text generator answer them on the executors."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col

from hoopmill.functions import report_text
from hoopmill.functions.columns import null_to_zero
from hoopmill.runtime import get_shuffle_partitions


def echo(prompt: str, **options) -> str:
    """A generator that returns its prompt, for dry runs without a language model."""
    return prompt


@dataclass(frozen=True)
class ReportWriter:
    """How reports are written.

    ``generator(prompt, temperature=..., max_tokens=...)`` returns a text. It is sent to the
    executors, where each task makes up to ``calls_per_task`` calls at a time.
    """

    generator: Callable[..., str] = echo
    template: str = report_text.PROMPT_TEMPLATE
    temperature: float = 0.3
    max_tokens: int = 800
    calls_per_task: int = 1
    name: str = "language_model"

    def reply(self, prompt: str) -> dict[str, str | None]:
        """The ``report`` for a prompt, or the ``error`` that the generator ran into."""
        try:
            text = self.generator(
                prompt, temperature=self.temperature, max_tokens=self.max_tokens
            )
            if not isinstance(text, str):
                raise TypeError(
                    f"The generator returned {type(text).__name__} instead of text"
                )
            text.encode()
        except Exception as failure:
            return {"report": None, "error": repr(failure)}
        return {"report": text, "error": None}


DRY_RUN_WRITER = ReportWriter(name="dry_run")
OFFLINE_WRITER = ReportWriter(
    report_text.offline_review, report_text.FACTS_TEMPLATE, name="offline_rules"
)


def with_prompt(
    briefs: DataFrame, template: str = report_text.PROMPT_TEMPLATE
) -> DataFrame:
    """Add each match's ``prompt``."""
    facts = map(col, ["match_id", "ml_insights", "key_stats"])
    return briefs.withColumn("prompt", report_text.prompt(*facts, template))


def build_prompts(
    matches: DataFrame, briefs: DataFrame, template: str = report_text.PROMPT_TEMPLATE
) -> DataFrame:
    """One ``prompt`` for each distinct ``match_id``, with its brief where it has one."""
    briefed = matches.select("match_id").distinct().join(briefs, "match_id", "left")
    return with_prompt(briefed, template).withColumn(
        "n_top", null_to_zero(array_size("top3"))
    )


def generate_reports(prompts: DataFrame, writer: ReportWriter) -> DataFrame:
    """Add ``report`` and ``error``. A failed call affects only its own row.

    Every action calls the generator again, so store the result before using it twice.
    """

    @arrow_udf("report string, error string")
    def generate(texts: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(writer.calls_per_task) as pool:
            each = pool.map if writer.calls_per_task > 1 else map
            replies = list(each(writer.reply, texts.to_pylist()))
        return pa.array(
            replies, pa.struct({"report": pa.string(), "error": pa.string()})
        )

    return (
        prompts.repartition(get_shuffle_partitions(prompts.sparkSession))
        .withColumn("_reply", generate.asNondeterministic()("prompt"))
        .select(*prompts.columns, "_reply.*")
    )
