"""Car spec feed: JSON-lines files of car records.

Each job decodes the lines with the declared car schema and projects, filters or aggregates
them. The running aggregates are complete-mode jobs when fed a stream; their final result is
the same aggregate over the whole feed, which is what the ``(spark, sf_dir)`` functions
return. Publishing to Kafka uses ``publish_cars``; the functions here return the records
that job writes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.aggregates import running
from millrace.plans import duck
from millrace.operators.records import conform_cars, decode_cars
from millrace.sources.kafka import write_kafka
from millrace.sources.tables import read_table

THRESHOLD = 140
SPECS = ["Horsepower", "Weight_in_lbs", "Cylinders", "Displacement", "Acceleration"]


def _cars(spark: SparkSession, sf_dir: str, *fields: str) -> DataFrame:
    return decode_cars(read_table(spark, sf_dir, "car_lines"), fields=fields)


def cars_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every car line with the declared car schema."""
    return _cars(spark, sf_dir)


def cars_conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every car line bound by field name to the typed car record, converting numbers given
    as text."""
    return conform_cars(read_table(spark, sf_dir, "car_lines"))


def car_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each car's name."""
    return _cars(spark, sf_dir, "Name").select(F.col("Name").alias("value"))


def powerful(cars: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Cars with horsepower above ``threshold`` (NULL horsepower never qualifies)."""
    return cars.where(F.col("Horsepower") > threshold)


def powerful_cars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Car records with horsepower above 140, all nine fields."""
    return powerful(_cars(spark, sf_dir))


def powerful_car_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of cars with horsepower above 140."""
    return running(_cars(spark, sf_dir, "Horsepower"), {"count": F.count_if(F.col("Horsepower") > THRESHOLD)})


def average_horsepower(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean of the non-NULL horsepower values."""
    return running(_cars(spark, sf_dir, "Horsepower"), {"avg_horsepower": F.avg("Horsepower")})


def cars_per_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cars per exact origin value; NULL origin is a group."""
    return _cars(spark, sf_dir, "Origin").groupBy("Origin").count()


def cars_per_origin_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cars per key computed from the record (here its origin)."""
    return _cars(spark, sf_dir, "Origin").groupBy(F.col("Origin").alias("key")).count()


def kafka_names(cars: DataFrame) -> DataFrame:
    """Kafka records keyed by the upper-cased name, with the name as value."""
    return cars.select(F.upper("Name").alias("key"), F.col("Name").alias("value"))


def kafka_json(cars: DataFrame, fields: tuple[str, ...] = ("Name", "Horsepower", "Origin")) -> DataFrame:
    """Kafka records keyed by name with a compact JSON value of ``fields``; NULL fields are
    left out of the JSON."""
    return cars.select(F.col("Name").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def publish_cars(cars_stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, as_json: bool = True):
    """Start publishing a car stream to one Kafka topic with its own checkpoint."""
    records = kafka_json(cars_stream) if as_json else kafka_names(cars_stream)
    return write_kafka(records, bootstrap_servers, topic, checkpoint)


def cars_to_kafka_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The records the name-keyed Kafka job publishes, one per car line."""
    return kafka_names(_cars(spark, sf_dir, "Name"))


def cars_to_kafka_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The records the JSON-valued Kafka job publishes, one per car line."""
    return kafka_json(_cars(spark, sf_dir, "Name", "Horsepower", "Origin"))


def origin_horsepower_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per origin: cars, cars with horsepower, and the horsepower range and mean."""
    return running(
        _cars(spark, sf_dir, "Origin", "Horsepower"),
        {
            "cars": F.count(F.lit(1)),
            "with_horsepower": F.count("Horsepower"),
            "min_horsepower": F.min("Horsepower"),
            "max_horsepower": F.max("Horsepower"),
            "avg_horsepower": F.avg("Horsepower"),
        },
        by=["Origin"],
    )


def _complete_specs(cars: DataFrame, extra: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in SPECS + extra:
        cond = cond & F.col(c).isNotNull()
    return cars.where(cond)


def car_mpg_linear_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinary least squares of miles per gallon on an intercept and five specs.

    The normal-equation solver builds the Gram matrix in one distributed pass and solves the
    small system on the driver; no regularisation or scaling.
    """
    rows = _complete_specs(_cars(spark, sf_dir), ["Miles_per_Gallon"])
    if rows.isEmpty():
        return spark.createDataFrame([], "term string, coefficient double, n bigint")
    data = VectorAssembler(inputCols=SPECS, outputCol="features").transform(
        rows.select(*[F.col(c).cast("double") for c in SPECS], "Miles_per_Gallon")
    )
    model = LinearRegression(
        featuresCol="features", labelCol="Miles_per_Gallon", solver="normal", regParam=0.0,
        elasticNetParam=0.0, standardization=False, fitIntercept=True,
    ).fit(data)
    n = model.summary.numInstances
    terms = [("intercept", float(model.intercept))] + [(c, float(v)) for c, v in zip(SPECS, model.coefficients)]
    return spark.createDataFrame([(t, v, int(n)) for t, v in terms], "term string, coefficient double, n bigint")


CLASSIFIER_FEATURES = SPECS + ["Miles_per_Gallon", "model_year"]
CLASSIFIER_SCHEMA = (
    "model string, train_rows bigint, test_rows bigint, accuracy double, baseline_accuracy double, commonest_origin string"
)


def _with_model_year(cars: DataFrame) -> DataFrame:
    return cars.withColumn("model_year", F.substring("Year", 1, 4).try_cast("double"))


def car_origin_classifier(spark: SparkSession, sf_dir: str, seed: int = 7) -> DataFrame:
    """Train a random forest to predict origin from the specs on a random 80% of the distinct cars
    and report accuracy on the held-out 20%, next to always guessing the commonest origin."""
    cars = _with_model_year(_cars(spark, sf_dir))
    rows = _complete_specs(cars, ["Miles_per_Gallon", "model_year", "Origin"]).select(
        *[F.col(c).cast("double").alias(c) for c in CLASSIFIER_FEATURES], "Origin"
    ).distinct()
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    if train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([], CLASSIFIER_SCHEMA)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="Origin", outputCol="label", handleInvalid="keep"),
        VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, seed=seed),
    ])
    model = pipeline.fit(train)
    predicted = model.transform(test)
    accuracy = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy").evaluate(predicted)
    commonest = train.groupBy("Origin").count().orderBy(F.desc("count"), "Origin").first()
    test_rows = test.count()
    baseline = test.where(F.col("Origin") == commonest["Origin"]).count() / test_rows if test_rows else None
    return spark.createDataFrame(
        [("random_forest", train.count(), test_rows, float(accuracy), baseline, commonest["Origin"])], CLASSIFIER_SCHEMA
    )


def car_spec_clusters(spark: SparkSession, sf_dir: str, k: int = 4, seed: int = 11) -> DataFrame:
    """Group cars with complete specs into ``k`` clusters with k-means on standardised specs
    (Lloyd's iterations, k-means|| start), and describe each cluster."""
    cars = _complete_specs(_cars(spark, sf_dir), ["Miles_per_Gallon"])
    cols = SPECS + ["Miles_per_Gallon"]
    if cars.isEmpty():
        schema = "cluster int, cars bigint, " + ", ".join(f"avg_{c} double" for c in cols) + ", commonest_origin string"
        return spark.createDataFrame([], schema)
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(
        cars.select(*[F.col(c).cast("double").alias(c) for c in cols], "Origin")
    )
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cars"),
        *[F.avg(c).alias(f"avg_{c}") for c in cols],
        F.mode("Origin").alias("commonest_origin"),
    ).orderBy("cluster")


# ---- reference SQL (DuckDB, over the raw tables) ------------------------------------------

CARS_DECODED_SQL = f"""
SELECT
  {duck.j_string('value', 'Name')} AS Name,
  {duck.j_double('value', 'Miles_per_Gallon')} AS Miles_per_Gallon,
  {duck.j_bigint('value', 'Cylinders')} AS Cylinders,
  {duck.j_double('value', 'Displacement')} AS Displacement,
  {duck.j_bigint('value', 'Horsepower')} AS Horsepower,
  {duck.j_bigint('value', 'Weight_in_lbs')} AS Weight_in_lbs,
  {duck.j_double('value', 'Acceleration')} AS Acceleration,
  {duck.j_string('value', 'Year')} AS Year,
  {duck.j_string('value', 'Origin')} AS Origin
FROM car_lines
"""


def _conformed_number(field: str, sqltype: str) -> str:
    text = f"trim({duck.j_string('value', field)}, ' ')"
    number = (
        f"CASE WHEN json_type({duck.object_or_null('value')}, '$.{field}') IN {duck.NUMBER_JSON} "
        f"THEN TRY_CAST({'trunc(' if sqltype == 'BIGINT' else '('}TRY_CAST(({duck.object_or_null('value')}) ->> '$.{field}' AS DOUBLE)) AS {sqltype}) END"
    )
    if sqltype == "BIGINT":
        spelled = duck.trunc_int_text(text, "BIGINT")
    else:
        spelled = f"CASE WHEN regexp_full_match({text}, '{duck.DECIMAL_RE}') THEN TRY_CAST({text} AS DOUBLE) END"
    return f"coalesce({number}, {spelled})"


CARS_CONFORMED_SQL = f"""
SELECT
  {duck.j_string('value', 'Name')} AS Name,
  {_conformed_number('Miles_per_Gallon', 'DOUBLE')} AS Miles_per_Gallon,
  {_conformed_number('Cylinders', 'BIGINT')} AS Cylinders,
  {_conformed_number('Displacement', 'DOUBLE')} AS Displacement,
  {_conformed_number('Horsepower', 'BIGINT')} AS Horsepower,
  {_conformed_number('Weight_in_lbs', 'BIGINT')} AS Weight_in_lbs,
  {_conformed_number('Acceleration', 'DOUBLE')} AS Acceleration,
  {duck.j_string('value', 'Year')} AS Year,
  {duck.j_string('value', 'Origin')} AS Origin
FROM car_lines
"""

CAR_NAMES_SQL = f"SELECT Name AS value FROM ({CARS_DECODED_SQL})"
POWERFUL_CARS_SQL = f"SELECT * FROM ({CARS_DECODED_SQL}) WHERE Horsepower > {THRESHOLD}"
POWERFUL_CAR_COUNT_SQL = f"SELECT count(*) FILTER (WHERE Horsepower > {THRESHOLD}) AS count FROM ({CARS_DECODED_SQL})"
AVERAGE_HORSEPOWER_SQL = f"SELECT avg(Horsepower) AS avg_horsepower FROM ({CARS_DECODED_SQL})"
CARS_PER_ORIGIN_SQL = f"SELECT Origin, count(*) AS count FROM ({CARS_DECODED_SQL}) GROUP BY Origin"
CARS_PER_ORIGIN_BY_KEY_SQL = f"SELECT Origin AS key, count(*) AS count FROM ({CARS_DECODED_SQL}) GROUP BY Origin"
CARS_TO_KAFKA_NAMES_SQL = f"SELECT upper(Name) AS key, Name AS value FROM ({CARS_DECODED_SQL})"
CARS_TO_KAFKA_JSON_SQL = f"""
SELECT Name AS key,
       json_merge_patch('{{}}', json_object('Name', Name, 'Horsepower', Horsepower, 'Origin', Origin))::VARCHAR AS value
FROM ({CARS_DECODED_SQL})
"""
ORIGIN_HORSEPOWER_SUMMARY_SQL = f"""
SELECT Origin, count(*) AS cars, count(Horsepower) AS with_horsepower, min(Horsepower) AS min_horsepower,
       max(Horsepower) AS max_horsepower, avg(Horsepower) AS avg_horsepower
FROM ({CARS_DECODED_SQL}) GROUP BY Origin
"""
