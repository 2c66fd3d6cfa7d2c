import pytest
import yaml
from pyspark.sql import functions as F

from lakeline.jobs import customers, sales
from lakeline.plans.spec import Spec, SpecError, load_spec, parse_spec, run_spec, transform, write_spec
from lakeline.session import fresh_schema


def _spec(**over):
    raw = {
        "name": "t",
        "source": {"file": {"format": "parquet", "path": "${root}/x"}},
        "transform": [],
        "target": {"mode": "overwrite"},
    }
    raw.update(over)
    return raw


def test_nested_and_flat_specs_load():
    flat = parse_spec(_spec(), {"root": "/r"})
    nested = parse_spec({"spec": _spec()}, {"root": "/r"})
    assert flat == nested and flat.source_path == "/r/x"


@pytest.mark.parametrize(
    "step,needle",
    [
        ({"type": "nope"}, "transform[1]"),
        ({"type": "dedupe", "method": "rank", "columns": ["k"]}, "order"),
        ({"type": "dedupe", "method": "rank", "columns": ["k"], "order": []}, "order"),
        ({"type": "dedupe", "method": "dropDuplicates", "columns": []}, "key"),
        ({"type": "dedupe", "method": "other", "columns": ["k"]}, "method"),
        ({"type": "filter"}, "condition"),
    ],
)
def test_bad_steps_are_named_before_reading(step, needle):
    ok = {"type": "select", "columns": ["*"]}
    with pytest.raises(SpecError) as err:
        parse_spec(_spec(transform=[ok, step]), {"root": "/r"})
    assert needle in str(err.value)


def test_missing_transform_means_no_steps():
    raw = _spec()
    del raw["transform"]
    assert parse_spec(raw, {"root": "/r"}).steps == []


def test_shipped_specs_load(spark):
    customer = load_spec("customer", variables={"source_root": "/in"})
    assert customer.source_path == "/in/crm_customers*.parquet"
    assert [f.name for f in customer.schema.fields][-2:] == ["age", "_rescued_data"]
    sales_spec = load_spec("sales", variables={"source_root": "/in"})
    assert sales_spec.name == "sales_r" and len(sales_spec.schema.fields) == 56


def test_customer_spec_one_row_per_key(spark, sf_mid):
    out = customers.customer_bronze_load(spark, sf_mid)
    assert out.columns[0] == "c_custkey" and len(out.columns) == 11
    raw = spark.read.parquet(f"{sf_mid}/crm_customers.parquet")
    assert out.count() == raw.select("c_custkey").distinct().count()
    assert out.groupBy("c_custkey").count().filter("count > 1").count() == 0
    assert out.filter(F.col("c_dummy").isNotNull() | F.col("_rescued_data").isNotNull()).count() == 0
    comments = {f.name: f.metadata.get("comment") for f in out.schema.fields}
    assert comments["c_custkey"] == "Customer number; one row per number after the load."
    # every surviving row is one of its key's input rows, conformed
    conformed = customers.conform_customer_schema(spark, sf_mid)
    assert out.exceptAll(conformed).count() == 0


def test_spec_and_composed_pipelines_agree(spark, sf_mid, tmp_path):
    landing = sales.export_sales_source(spark, sf_mid, str(tmp_path / "landing"))
    spec = load_spec("sales", variables={"source_root": landing})
    spec.schema = None
    from_spec = transform(spark.read.parquet(f"{landing}/*"), spec)
    from_calls = transform(spark.read.parquet(f"{landing}/*"), sales.SALES_PIPELINE)
    assert from_spec.columns == from_calls.columns
    assert from_spec.exceptAll(from_calls).count() == 0
    assert from_calls.exceptAll(from_spec).count() == 0


def test_user_function_between_steps(spark, sf_small):
    catalog, schema = fresh_schema(spark, "t").split(".")
    tag = lambda df: df.withColumn("tagged", F.lit(True))
    columns = {"type": "select", "columns": ["i_item_sk", "i_item_id"]}
    spec = Spec("items", source_path=f"{sf_small}/product_versions.parquet", steps=[columns, tag])
    name = write_spec(spark, spec, catalog, schema)
    assert spark.read.table(name).columns == ["i_item_sk", "i_item_id", "tagged"]


def test_run_spec_from_a_custom_folder(spark, sf_small, tmp_path):
    spec = _spec(
        name="versions",
        transform=[{"type": "filter", "condition": "i_brand_id IS NOT NULL"}],
        source={"file": {"format": "parquet", "path": "${root}/product_versions.parquet"}},
    )
    (tmp_path / "versions.spec.yaml").write_text(yaml.safe_dump(spec))
    catalog, schema = fresh_schema(spark, "t").split(".")
    name = run_spec(spark, "versions", catalog, schema, {"root": sf_small}, spec_dir=tmp_path)
    assert name.endswith(".versions_bronze")
    assert spark.read.table(name).filter("i_brand_id IS NULL").count() == 0


def test_command_line(spark, sf_small):
    from lakeline.plans.spec import main

    catalog, schema = fresh_schema(spark, "cli").split(".")
    name = main(["--spec", "customer", "--catalog", catalog, "--schema", schema, "--var", f"source_root={sf_small}"])
    assert name == f"{catalog}.{schema}.customer_bronze"
    assert spark.read.table(name).count() > 0


def test_every_spec_of_a_folder_runs(spark, tmp_path):
    from lakeline.plans.spec import run_specs
    from lakeline.session import fresh_schema

    spark.range(5).write.parquet(f"{tmp_path}/rows")
    text = "name: {0}\nsource: {{file: {{format: parquet, path: '{1}'}}}}\ntransform: [{2}]\ntarget: {{mode: overwrite}}\n"
    rows = f"{tmp_path}/rows"
    for name, path, step in [
        ("broken", rows, "{type: pivot}"),
        ("good", rows, "{type: filter, condition: id > 1}"),
        ("lost", f"{tmp_path}/nowhere", ""),
    ]:
        (tmp_path / f"{name}.spec.yaml").write_text(text.format(name, path, step))
    schema = fresh_schema(spark, "batch")
    for _ in range(2):
        got = {r.spec: r for r in run_specs(spark, tmp_path, *schema.split(".")).collect()}
        assert tuple(got["good"])[1:] == ("loaded", "good_bronze", 3, None)
        assert got["broken"].status == "invalid" and "pivot" in got["broken"].problem
        assert got["lost"].status == "failed" and "nowhere" in got["lost"].problem
    assert [t.name for t in spark.catalog.listTables(schema)] == ["good_bronze"]
