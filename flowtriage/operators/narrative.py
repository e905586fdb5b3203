"""Analyst narratives for threats: the prompt, and generation through a
caller-supplied text generator.

Generation runs in ``mapInPandas``: one generator per partition (so a client
connection is opened once per task, not per row), one call per threat, and a
failure keeps the row with an ``LLM unavailable: <error>`` text.  What is sent, and
what comes back, is noted in the shared work folder.  So a task that runs again, for
whatever reason, takes over the narratives it has paid for, sends only what was never
sent, and marks the few rows whose answer was lost.  Callers persist the result
(``narrate_threats`` writes it) before using it twice.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from typing import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F, types as T

from flowtriage.functions.alerts import is_threat
from flowtriage.functions.text import format_decimal
from flowtriage.operators.attributions import format_attribution_lines
from flowtriage.operators.intel import technique_name_for_id
from flowtriage.session import run_folder

UNAVAILABLE = "LLM unavailable: "
# Threats noted as sent at once; so many answers at most are lost with a task.
GROUP = 16
# Threats of one task.  It looks through its notes before each group, so their number has to stay small.
TASK_THREATS = 5_000

# Our prompt template; the five slots are filled per threat.
PROMPT_TEMPLATE = (
    "You are assisting a security operations analyst.\n"
    "A network flow was classified as {attack_type} with confidence {confidence}.\n"
    "MITRE ATT&CK technique: {technique}. Tactic: {tactic}.\n"
    "Features that drove the decision (SHAP values):\n{features_text}\n"
    "Answer in exactly three sentences: what this detection means, which feature is the most "
    "suspicious and why, and one concrete mitigation."
)


def _fill(template: str, slots: dict[str, Column]) -> Column:
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(slots[rest[start + 1:end]])
        rest = rest[end + 1:]
    return F.concat(*parts)


def build_prompt(audit: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Prompt slots and text for every threat record whose attributions parse."""
    features_text = format_attribution_lines(F.col("top_features"))
    name = technique_name_for_id(F.col("technique_id"))
    technique = F.when(name.isNull(), F.lit("Unknown")).otherwise(
        F.concat(name, F.lit(" ("), F.col("technique_id"), F.lit(")")))
    slots = {
        "attack_type": F.col("prediction"),
        "technique": technique,
        "tactic": F.coalesce(F.col("tactic"), F.lit("Unknown")),
        "confidence": format_decimal(F.col("confidence"), 2),
        "features_text": features_text,
    }
    rows = audit.where(is_threat(F.col("prediction"))).select(
        "id", *[v.alias(k) for k, v in slots.items()]).where(F.col("features_text").isNotNull())
    filled = _fill(template, {k: F.col(k) for k in slots})
    return rows.withColumn("prompt", filled)


Generator = Callable[[dict], str]


class TemplateNarrator:
    """Offline generator: three sentences composed from the prompt slots.

    Stands in where no language-model service is reachable; any callable
    taking the slot dictionary and returning text can replace it.
    """

    def __call__(self, slots: dict) -> str:
        first = (slots.get("features_text") or "").split("\n")[0].strip().lstrip("- ").strip()
        feature = first.split(":")[0] if first else "no single feature"
        return (f"This flow was classified as {slots['attack_type']} with confidence "
                f"{slots['confidence']}, consistent with {slots['technique']} "
                f"({slots['tactic']}). "
                f"The most suspicious signal is {feature}, which moved the score the most. "
                f"Isolate the source, review related flows and tighten filtering for this "
                f"traffic pattern.")


class SentRecord:
    """The threats of one partition that were sent in this run, with their narratives once they are there.

    Every note is a small file of its own.  One that is cut off counts for nothing: its
    threats were not sent yet, or stay noted as sent without an answer.
    """

    def __init__(self, folder: str):
        task = TaskContext.get()
        self.files, root = fs.FileSystem.from_uri(folder)
        self.folder = f"{root}/{task.partitionId() if task else 0}"
        self.files.create_dir(self.folder)
        self.entries: dict[str, str | None] = {}
        self.read: set[str] = set()

    def _add(self, path: str, entries: dict[str, str | None]) -> None:
        self.read.add(path)
        self.entries.update({k: v for k, v in entries.items() if v is not None or k not in self.entries})

    def refresh(self) -> None:
        """Take in what other attempts at this partition have noted."""
        for info in self.files.get_file_info(fs.FileSelector(self.folder)):
            if info.path not in self.read:
                with self.files.open_input_stream(info.path) as stream:
                    content = stream.read()
                try:
                    self._add(info.path, json.loads(content))
                except ValueError:
                    continue

    def note(self, entries: dict[str, str | None]) -> None:
        path = f"{self.folder}/{uuid.uuid4().hex}.json"
        with self.files.open_output_stream(path) as stream:
            stream.write(json.dumps(entries).encode())
        self._add(path, entries)


class Narrator:
    """Narrates the threats of one task, each at most once in a run."""

    def __init__(self, factory: Callable[[], Generator], folder: str):
        self.factory, self.generate, self.sent = factory, None, SentRecord(folder)

    def _narrate(self, slots: dict) -> str:
        try:
            if self.generate is None:
                self.generate = self.factory()
            text = self.generate(slots)
            if not text:
                raise ValueError("empty narrative")
            return str(text)
        except Exception as exc:
            return UNAVAILABLE + str(exc)

    def __call__(self, ids: list, slots: list[dict]) -> list[str]:
        keys = [hashlib.sha256(repr((i, sorted(s.items()))).encode()).hexdigest() for i, s in zip(ids, slots)]
        for start in range(0, len(keys), GROUP):
            self.sent.refresh()
            fresh = {k: s for k, s in zip(keys[start:start + GROUP], slots[start:start + GROUP])
                     if k not in self.sent.entries}
            if fresh:
                self.sent.note(dict.fromkeys(fresh))
                self.sent.note({k: self._narrate(s) for k, s in fresh.items()})
        return [self.sent.entries[k] or UNAVAILABLE + "sent before, but the answer was lost" for k in keys]


def _narrate_partitions(factory: Callable[[], Generator], folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        narrate = Narrator(factory, folder)
        for pdf in batches:
            yield pd.DataFrame({"id": pdf["id"].astype("int64"),
                                "narrative": narrate(pdf["id"].tolist(), pdf.to_dict("records"))})
    return run


def generate_narratives(prompts: DataFrame,
                        factory: Callable[[], Generator] = TemplateNarrator) -> DataFrame:
    """Run the generator over prompt rows; returns ``id, narrative``.

    The result is not deterministic in general: persist it before reuse.
    """
    folder = run_folder(prompts.sparkSession, "sent-threats")
    prompts = prompts.repartition(1 + prompts.count() // TASK_THREATS, "id")
    return prompts.mapInPandas(_narrate_partitions(factory, folder), "id long, narrative string")


def attribution_lines(top: Column) -> Column:
    """Prompt bullet text from an attribution array (numbers printed as Python does)."""
    from flowtriage.functions.text import python_float_text
    return F.array_join(F.transform(top, lambda e: F.concat(
        F.lit("  - "), F.coalesce(e["feature"], F.lit("None")), F.lit(": SHAP value "),
        F.coalesce(python_float_text(e["shap_value"]), F.lit("None")))), "\n")


def detection_slots(prediction: Column, technique_id: Column, tactic: Column,
                    confidence: Column, top: Column) -> dict[str, Column]:
    """Prompt slots of a fresh detection."""
    name = technique_name_for_id(technique_id)
    return {
        "attack_type": prediction,
        "technique": F.when(name.isNull(), F.lit("Unknown")).otherwise(
            F.concat(name, F.lit(" ("), technique_id, F.lit(")"))),
        "tactic": F.coalesce(tactic, F.lit("Unknown")),
        "confidence": format_decimal(confidence, 2),
        "features_text": attribution_lines(top),
    }


def _narrate_threat_rows(factory: Callable[[], Generator], slot_cols: list[str], flag: str, key: str, folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        narrate = None
        for pdf in batches:
            threats = pdf[flag].to_numpy(bool)
            texts = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            if threats.any():
                narrate = narrate or Narrator(factory, folder)
                texts[threats] = narrate(pdf.loc[threats, key].tolist(), pdf.loc[threats, slot_cols].to_dict("records"))
            out = pdf.drop(columns=slot_cols + [flag])
            out["narrative"] = texts
            yield out
    return run


def narrate_detections(df: DataFrame, factory: Callable[[], Generator] = TemplateNarrator,
                       min_confidence: float | None = None, key: str = "request_id") -> DataFrame:
    """Add ``narrative`` to detections: text for threats, null for benign rows.

    The generator is only called for threats (at or above ``min_confidence``
    when given); every other column passes through unchanged.  ``key`` tells threats apart.
    """
    slots = detection_slots(F.col("prediction"), F.col("technique_id"), F.col("tactic"),
                            F.col("confidence"), F.col("top_features"))
    threat = is_threat(F.col("prediction"))
    if min_confidence is not None:
        threat = threat & (F.col("confidence") >= F.lit(min_confidence))
    prompt = _fill(PROMPT_TEMPLATE, slots)
    with_slots = df.withColumns({**{f"__slot_{k}": v for k, v in slots.items()},
                                 "__slot_prompt": prompt,
                                 "__threat": F.coalesce(threat, F.lit(False))})
    slot_cols = [f"__slot_{k}" for k in list(slots) + ["prompt"]]
    schema = T.StructType(df.schema.fields + [T.StructField("narrative", T.StringType())])

    def rename(factory_):
        def make():
            gen = factory_()
            return lambda s: gen({k[len("__slot_"):]: v for k, v in s.items()})
        return make

    folder = run_folder(df.sparkSession, "sent-threats")
    return with_slots.mapInPandas(
        _narrate_threat_rows(rename(factory), slot_cols, "__threat", key, folder), schema)
