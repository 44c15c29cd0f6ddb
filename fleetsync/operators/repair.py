"""Repair of snapshot lines that unquoted commas gave too many fields.

A name such as ``Clínica Sol, Filial`` without quotes shifts all fields behind
it. If only one way to put the surplus commas back makes sense of the line, that
is taken: the make and model must be a pair that other lines have, and the MAC
address must look like one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.schema import EXPECTED_FIELDS, FILE_FIELDS
from fleetsync.session import broadcast_if_small

# Fields that may hold a comma.
WITH_COMMAS = ["entity", "serial_number", "asset_id", "link"]

MAC = "^$|^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}$"


def repair_shifted_lines(lines: DataFrame) -> DataFrame:
    """The shifted ones of all ``lines`` (source_file, line), with their eleven fields if exactly one repair fits.

    Lines have no quotes; one with more than eleven pieces between commas is
    shifted. Returns source_file, line, ``repaired`` and the fields, untrimmed,
    which are NULL where no repair or more than one fits.
    """
    cut = lines.select("source_file", "line", F.split("line", ",", -1).alias("pieces"))
    place = {name: i for i, name in enumerate(FILE_FIELDS)}
    whole = cut.where(F.size("pieces") == EXPECTED_FIELDS)
    make, model = F.col("pieces")[place["make"]], F.col("pieces")[place["model"]]
    known = broadcast_if_small(whole.select(make.alias("make"), model.alias("model"), F.lit(True).alias("known")).distinct())

    found = cut.where(F.size("pieces") > EXPECTED_FIELDS)
    width = F.size("pieces") - EXPECTED_FIELDS + 1
    for name in WITH_COMMAS:
        i = place[name]
        joined = F.array(F.array_join(F.slice("pieces", i + 1, width), ","))
        behind = F.slice("pieces", F.lit(i + 1) + width, F.lit(EXPECTED_FIELDS))
        fields = F.concat(F.slice("pieces", 1, i), joined, behind) if i else F.concat(joined, behind)
        found = found.withColumn("fields", fields).withColumns(
            {"make": F.col("fields")[place["make"]], "model": F.col("fields")[place["model"]]}
        )
        fits = F.col("known").isNotNull() & F.col("fields")[place["mac_address"]].rlike(MAC)
        found = found.join(known, ["make", "model"], "left").withColumn(f"as_{name}", F.when(fits, F.col("fields")))
        found = found.drop("make", "model", "known", "fields")
    found = found.withColumn("fitting", F.array_compact(F.array(*[f"as_{name}" for name in WITH_COMMAS])))
    only = F.when(F.size("fitting") == 1, F.col("fitting")[0])
    return found.select(
        "source_file", "line", (F.size("fitting") == 1).alias("repaired"), *[only[i].alias(name) for name, i in place.items()]
    )


def importable(repairs: DataFrame) -> DataFrame:
    """Repaired lines as raw snapshot lines, ready for the import; the others stay in quarantine."""
    return repairs.where("repaired").select("source_file", *FILE_FIELDS, F.lit(EXPECTED_FIELDS).alias("n_fields"))
