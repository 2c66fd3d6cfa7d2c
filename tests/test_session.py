from lakeline.session import checkpoint_root, fresh_schema, sql_conf, work_dir


def test_work_dirs_are_unique_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_fresh_schema_lives_under_the_checkpoint_root(spark):
    name = fresh_schema(spark, "t")
    catalog, schema = name.split(".")
    location = spark.sql(f"DESCRIBE SCHEMA EXTENDED {name}").filter("info_name = 'Location'").first()
    assert catalog == "spark_catalog" and schema.startswith("t_")
    assert checkpoint_root(spark).removeprefix("file:") in location.info_value


def test_sql_conf_restores_previous_values(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with sql_conf(spark, spark__sql__shuffle__partitions="3"):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
