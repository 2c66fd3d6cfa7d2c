"""Spec-driven pipeline: read a file source, apply the listed steps in order, conform, write.

A spec is YAML (optionally nested under a top-level ``spec:`` key)::

    name: customer
    source: {file: {format: parquet, path: ${source_root}/customer/*}}
    transform:
    - {type: dedupe, method: dropDuplicates, columns: [c_custkey]}
    - {type: dedupe, method: rank, columns: [k], order: [updated_at]}
    - {type: select, columns: ['*'], drop: [tmp]}
    - {type: filter, condition: "qty > 50"}
    target: {mode: overwrite}

``${var}`` in the source path is filled from the caller's variables.  An optional schema file
beside the spec (``<name>.schema.json`` in Spark's JSON form, or ``<name>.schema.ddl``) is
applied after the steps.  Every step is validated before anything is read, and the bad step is
named.  Steps are never reordered: a filter written after a rank stays after it.

Python callers fill the same :class:`Spec`; its steps may then be any functions from a DataFrame
to a DataFrame, and its rows may come from a DataFrame instead of files::

    spec = Spec("sales", steps=[lambda df: latest_per_key(df, ["item"], ["sold_at"]), my_function])
    write_spec(spark, spec, "spark_catalog", "shop", rows=joined)
"""

from __future__ import annotations

import logging
import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import Path

import yaml
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeline.operators.conform import conform, load_schema
from lakeline.operators.dedupe import STRATEGIES, dedupe_keys, latest_per_key
from lakeline.operators.columns import select_except
from lakeline.operators.rows import filter_rows
from lakeline.sinks.tables import SAVE_MODES, table_name, write_table
from lakeline.sources.files import read_files

log = logging.getLogger(__name__)

SPEC_DIR = Path(__file__).parent / "specs"

Step = Callable[[DataFrame], DataFrame]


class SpecError(ValueError):
    """A spec that cannot run, with the offending key or step named."""


@dataclass
class Spec:
    name: str
    source_format: str = "parquet"
    source_path: str = ""
    steps: list[Mapping | Step] = field(default_factory=list)
    mode: str = "overwrite"
    source_options: dict = field(default_factory=dict)
    target_format: str = "parquet"
    schema: T.StructType | None = None


def _as_list(value, what: str) -> list[str]:
    if isinstance(value, str) or not isinstance(value, list) or not all(
        isinstance(v, str) for v in value
    ):
        raise SpecError(f"{what} must be a list of column names")
    return value


def validate_step(index: int, step: Mapping) -> None:
    """Raise :class:`SpecError` naming step ``index`` when it cannot be built."""
    where = f"transform[{index}]"
    if not isinstance(step, Mapping):
        raise SpecError(f"{where} must be a mapping")
    kind = step.get("type")
    if kind == "dedupe":
        method = step.get("method")
        if method not in ("dropDuplicates", "rank"):
            raise SpecError(f"{where}: unknown dedupe method {method!r}")
        if not _as_list(step.get("columns"), f"{where}.columns"):
            raise SpecError(f"{where}: dedupe needs a non-empty key list")
        if method == "rank" and not _as_list(step.get("order"), f"{where}.order"):
            raise SpecError(f"{where}: rank needs a non-empty order list")
        if step.get("strategy", "window") not in STRATEGIES:
            raise SpecError(f"{where}: unknown rank strategy {step['strategy']!r}")
    elif kind == "filter":
        cond = step.get("condition")
        if not isinstance(cond, str) or not cond.strip():
            raise SpecError(f"{where}: filter needs a condition")
    elif kind == "select":
        if "columns" in step:
            _as_list(step["columns"], f"{where}.columns")
        if "drop" in step:
            _as_list(step["drop"], f"{where}.drop")
    else:
        raise SpecError(f"{where}: unknown step type {kind!r}")


def build_step(step: Mapping) -> Step:
    """The DataFrame function for one validated step."""
    kind = step["type"]
    if kind == "dedupe" and step["method"] == "dropDuplicates":
        cols = list(step["columns"])
        return lambda df: dedupe_keys(df, cols)
    if kind == "dedupe":
        keys, order = list(step["columns"]), list(step["order"])
        strategy = step.get("strategy", "window")
        return lambda df: latest_per_key(df, keys, order, strategy)
    if kind == "filter":
        cond = step["condition"]
        return lambda df: filter_rows(df, cond)
    columns = list(step.get("columns") or ["*"])
    drop = list(step.get("drop") or [])
    return lambda df: select_except(df, drop, columns)


def parse_spec(raw: Mapping, variables: Mapping[str, str] | None = None) -> Spec:
    """Validate a spec mapping (nested under ``spec:`` or not) into a :class:`Spec`."""
    if isinstance(raw, Mapping) and set(raw) == {"spec"}:
        raw = raw["spec"]
    if not isinstance(raw, Mapping):
        raise SpecError("a spec must be a mapping")
    name = raw.get("name")
    if not isinstance(name, str) or not name:
        raise SpecError("spec needs a name")
    source = raw.get("source") or {}
    file = source.get("file") if isinstance(source, Mapping) else None
    if not isinstance(file, Mapping) or not file.get("format") or not file.get("path"):
        raise SpecError("spec needs source.file with format and path")
    steps = raw.get("transform") or []
    if not isinstance(steps, list):
        raise SpecError("transform must be a list of steps")
    for i, step in enumerate(steps):
        validate_step(i, step)
    target = raw.get("target") or {}
    mode = target.get("mode") if isinstance(target, Mapping) else None
    if mode not in SAVE_MODES:
        raise SpecError(f"target.mode must be one of {SAVE_MODES}, not {mode!r}")
    try:
        path = string.Template(str(file["path"])).substitute(variables or {})
    except KeyError as exc:
        raise SpecError(f"source.file.path needs variable {exc.args[0]!r}") from None
    return Spec(
        name=name,
        source_format=str(file["format"]),
        source_path=path,
        steps=list(steps),
        mode=mode,
        source_options=dict(file.get("options") or {}),
        target_format=str(target.get("format", "parquet")),
    )


def load_spec(
    spec_name: str, spec_dir: str | Path = SPEC_DIR, variables: Mapping[str, str] | None = None
) -> Spec:
    """Load ``<spec_dir>/<spec_name>.spec.yaml`` and its optional schema file."""
    folder = Path(spec_dir)
    with open(folder / f"{spec_name}.spec.yaml", encoding="utf-8") as fh:
        spec = parse_spec(yaml.safe_load(fh), variables)
    for suffix in (".schema.json", ".schema.ddl"):
        candidate = folder / f"{spec_name}{suffix}"
        if candidate.exists():
            spec.schema = load_schema(candidate)
            break
    return spec


def transform(df: DataFrame, spec: Spec) -> DataFrame:
    """Apply the spec's steps in the order written, then its schema when it has one."""
    for step in spec.steps:
        df = df.transform(step if callable(step) else build_step(step))
    return conform(df, spec.schema) if spec.schema is not None else df


def run_spec(
    spark: SparkSession,
    spec_name: str,
    catalog: str,
    schema: str,
    variables: Mapping[str, str] | None = None,
    spec_dir: str | Path = SPEC_DIR,
    suffix: str | None = "bronze",
    target_format: str | None = None,
) -> str:
    """Run a named spec end to end and return the written table's name.

    Target: ``<catalog>.<schema>.<name>_<suffix>`` in the spec's save mode.
    """
    spec = load_spec(spec_name, spec_dir, variables)
    if target_format:
        spec.target_format = target_format
    return write_spec(spark, spec, catalog, schema, suffix)


def write_spec(
    spark: SparkSession,
    spec: Spec,
    catalog: str,
    schema: str,
    suffix: str | None = None,
    rows: DataFrame | None = None,
) -> str:
    """Apply a spec to its source files, or to ``rows``, and return the written table's name."""
    target = table_name(catalog, schema, spec.name, suffix)
    if rows is None:
        rows = read_files(spark, spec.source_path, spec.source_format, spec.source_options)
    log.info("spec %s: %s -> %s", spec.name, spec.source_path or "rows", target)
    write_table(transform(rows, spec), target, spec.mode, spec.target_format)
    return target


BATCH_REPORT = "spec STRING, status STRING, target_table STRING, row_count BIGINT, problem STRING"


def run_specs(
    spark: SparkSession,
    spec_dir: str | Path,
    catalog: str,
    schema: str,
    variables: Mapping[str, str] | None = None,
    suffix: str | None = "bronze",
) -> DataFrame:
    """Run every spec of a folder; one that cannot run is reported and the others go on.

    Returns one row per spec: its status is ``loaded``, ``invalid`` (the spec is wrong; nothing
    was read) or ``failed`` (Spark could not run it), with the problem named.
    """
    report = []
    for path in sorted(Path(spec_dir).glob("*.spec.yaml")):
        name = path.name.removesuffix(".spec.yaml")
        try:
            spec = load_spec(name, spec_dir, variables)
            name = spec.name
            target = write_spec(spark, spec, catalog, schema, suffix)
            report.append((name, "loaded", target.split(".")[-1], spark.read.table(target).count(), None))
        except (SpecError, yaml.YAMLError) as error:
            report.append((name, "invalid", None, None, str(error)))
        except PySparkException as error:
            log.exception("spec %s failed", name)
            report.append((name, "failed", None, None, str(error)))
    return spark.createDataFrame(report, BATCH_REPORT)


def main(argv: list[str] | None = None) -> str | None:
    """Command line: ``python -m lakeline.plans.spec --spec customer --catalog C --schema S
    --var source_root=/landing``; prints and returns the
    written table's name.  Without ``--spec`` it runs every spec of ``--spec-dir`` and prints a report."""
    import argparse

    parser = argparse.ArgumentParser(description="Run one load spec, or all specs of a folder")
    parser.add_argument("--spec", help="spec name, <name>.spec.yaml (default: every spec)")
    parser.add_argument("--catalog", required=True)
    parser.add_argument("--schema", required=True)
    parser.add_argument("--spec-dir", default=str(SPEC_DIR))
    parser.add_argument("--var", action="append", default=[], help="name=value for ${name}")
    parser.add_argument("--suffix", default="bronze")
    args = parser.parse_args(argv)
    variables = dict(v.split("=", 1) for v in args.var)
    spark = SparkSession.builder.getOrCreate()
    suffix = args.suffix or None
    if not args.spec:
        run_specs(spark, args.spec_dir, args.catalog, args.schema, variables, suffix).show(truncate=False)
        return None
    table = run_spec(spark, args.spec, args.catalog, args.schema, variables, args.spec_dir, suffix)
    print(table)
    return table


if __name__ == "__main__":
    main()
