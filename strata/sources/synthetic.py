"""Repeatable synthetic rows, generated on the executors.

Every value is a pure function of (seed, field name, row id): a hash of the
text '<seed>:<field>:<id>' picks numbers, dates and words.  The same
parameters therefore give the same rows whatever the partitioning, in batch
or streamed, and after any restart.  Rows are ``spark.range`` ids with Spark
column expressions; the stream's Python reader only hands out id ranges.

Field rules: a field named ``id`` takes the row index (in its declared type);
an ``int`` is drawn from 1 to 100,000; a ``date`` is a day from 2000 to 2024;
a ``string`` named like a known kind (name, date, zipcode, state, ...) gets a
plausible value of that kind, any other string a word; other types are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# US state names, as used for ``state`` fields.
US_STATES = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut", "Delaware",
    "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky",
    "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi",
    "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey", "New Mexico",
    "New York", "North Carolina", "North Dakota", "Ohio", "Oklahoma", "Oregon", "Pennsylvania",
    "Rhode Island", "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah", "Vermont",
    "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
]
FIRST_NAMES = [
    "Ada", "Ben", "Cara", "Dev", "Eli", "Fay", "Gus", "Hana", "Ivo", "Jun", "Kai", "Lena", "Milo",
    "Nia", "Otto", "Pia", "Quin", "Rosa", "Sami", "Tess", "Uma", "Vic", "Wren", "Yara", "Zed",
]
LAST_NAMES = [
    "Abbott", "Baker", "Chen", "Diaz", "Evans", "Fischer", "Garcia", "Haddad", "Ito", "Jensen",
    "Kowal", "Larsen", "Moreau", "Nakamura", "Okafor", "Patel", "Quinn", "Rossi", "Silva", "Tanaka",
    "Ueda", "Varga", "Weber", "Xu", "Young", "Zimmer",
]
CITIES = [
    "Springfield", "Riverton", "Fairview", "Lakeside", "Georgetown", "Franklin", "Clinton",
    "Salem", "Madison", "Ashland", "Dover", "Milton", "Oxford", "Bristol", "Newport",
]
STREETS = ["Oak", "Maple", "Cedar", "Pine", "Elm", "Lake", "Hill", "Park", "Main", "River"]
WORDS = [
    "amber", "birch", "coral", "delta", "ember", "fjord", "grove", "harbor", "iris", "jade",
    "kelp", "lumen", "mesa", "nova", "opal", "prism", "quartz", "ridge", "sage", "tundra",
]
EMAIL_DOMAINS = ["example.com", "mail.test", "corp.test", "post.test"]

DEFAULT_SCHEMA = "id int, name string, date string, zipcode string, state string"
DAY_ZERO = "2000-01-01"
DAYS = 9132


def draw(seed: int, field: str, row_id: Column, salt: str = "") -> Column:
    """Uniform integer in [0, 2^32) from md5('<seed>:<field><salt>:<id>')."""
    text = F.concat(F.lit(f"{seed}:{field}{salt}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pick(words: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (h % len(words) + 1).cast("int"))


def _day(seed: int, field: str, row_id: Column) -> Column:
    return F.date_add(F.lit(DAY_ZERO).cast("date"), (draw(seed, field, row_id) % DAYS).cast("int"))


def _string_value(seed: int, field: str, row_id: Column) -> Column:
    h = lambda salt="": draw(seed, field, row_id, salt)
    kind = field.lower()
    if kind in ("name", "full_name"):
        return F.concat_ws(" ", pick(FIRST_NAMES, h("f")), pick(LAST_NAMES, h("l")))
    if kind == "first_name":
        return pick(FIRST_NAMES, h())
    if kind == "last_name":
        return pick(LAST_NAMES, h())
    if kind in ("date", "day"):
        return F.date_format(_day(seed, field, row_id), "yyyy-MM-dd")
    if kind in ("zipcode", "zip", "postal_code"):
        return F.lpad((h() % 100000).cast("string"), 5, "0")
    if kind == "state":
        return pick(US_STATES, h())
    if kind == "city":
        return pick(CITIES, h())
    if kind == "address":
        return F.format_string("%d %s St", (h("n") % 9999 + 1).cast("int"), pick(STREETS, h("s")))
    return pick(WORDS, h())


def field_value(seed: int, field: T.StructField, row_id: Column) -> Column:
    """The generated value of one field for the row ``row_id``."""
    if field.name == "id":
        return row_id.cast(field.dataType)
    if isinstance(field.dataType, T.IntegerType):
        return (draw(seed, field.name, row_id) % 100000 + 1).cast("int")
    if isinstance(field.dataType, T.DateType):
        return _day(seed, field.name, row_id)
    if isinstance(field.dataType, T.StringType):
        return _string_value(seed, field.name, row_id)
    return F.lit(None).cast(field.dataType)


def _schema(schema: str | T.StructType) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


def generate(ids: DataFrame, schema: str | T.StructType = DEFAULT_SCHEMA, seed: int = 0,
             id_col: str = "id") -> DataFrame:
    """Rows for the ids in ``ids`` (a bigint column), one column per field."""
    st = _schema(schema)
    rid = F.col(id_col).cast("bigint")
    return ids.select(*[field_value(seed, f, rid).alias(f.name) for f in st.fields])


def synthetic_rows(spark: SparkSession, schema: str | T.StructType = DEFAULT_SCHEMA,
                   num_rows: int = 3, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``num_rows`` rows with ids 0 to num_rows - 1."""
    ids = spark.range(0, num_rows, 1, partitions) if partitions else spark.range(num_rows)
    return generate(ids, schema, seed)


PEOPLE_SCHEMA = (
    "id bigint, first_name string, last_name string, email string, phone_number string, ssn string, "
    "address string, city string, state string, postal_code string, date_of_birth date, income double"
)


def synthetic_people(spark: SparkSession, n: int = 10000, seed: int = 0, as_of: str = "2024-06-30",
                     partitions: int | None = None) -> DataFrame:
    """Personal-data rows with ids 1 to n: names, one-'@' e-mail, phone, SSN,
    address, state, five-digit postal code, birth date giving an age of 18
    to 89 at ``as_of``, and an income of 30,000 to 150,000 in cents."""
    ids = spark.range(1, n + 1, 1, partitions) if partitions else spark.range(1, n + 1)
    rid = F.col("id")
    h = lambda field: draw(seed, field, rid)
    first = pick(FIRST_NAMES, h("first_name"))
    last = pick(LAST_NAMES, h("last_name"))
    digits = lambda field, width: F.lpad((h(field) % (10 ** width)).cast("string"), width, "0")
    age = (h("age") % 72 + 18).cast("int")
    dob = F.date_sub(F.add_months(F.lit(as_of).cast("date"), -12 * age), (h("dob") % 365).cast("int"))
    return ids.select(
        rid.alias("id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), rid.cast("string"), F.lit("@"),
                 pick(EMAIL_DOMAINS, h("email"))).alias("email"),
        F.concat_ws("-", digits("phone_a", 3), digits("phone_b", 3), digits("phone_c", 4)).alias("phone_number"),
        F.concat_ws("-", digits("ssn_a", 3), digits("ssn_b", 2), digits("ssn_c", 4)).alias("ssn"),
        _string_value(seed, "address", rid).alias("address"),
        pick(CITIES, h("city")).alias("city"),
        pick(US_STATES, h("state")).alias("state"),
        digits("postal_code", 5).alias("postal_code"),
        dob.alias("date_of_birth"),
        F.round(F.lit(30000.0) + (h("income") % 12000001) / F.lit(100.0), 2).alias("income"),
    )
