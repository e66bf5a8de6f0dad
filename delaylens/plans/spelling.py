"""Clusters of near-identical spellings of road locations.

Two spellings are linked when their normal forms (upper case, no-break
spaces as spaces, white space collapsed and trimmed) are equal, or when
both normal forms have at least ``min_length`` characters and one edit
(insert, delete or substitute a code point) turns one into the other.
Clusters are the connected components of these links.

Candidate pairs are found without comparing all pairs:

* substitution at position i: the forms that read alike once position i
  is removed differ only there, so each form is linked to the smallest
  form sharing that key (a star, never all pairs);
* insertion or deletion: removing one character from the longer form
  gives the shorter form exactly, an equality join against the forms.

The work grows with the number of distinct spellings (and their length),
not with the number of incidents: the incident rows are only scanned once
for their distinct spellings, which are checkpointed, as are the normal
forms, so later steps never rescan the incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions import spelling_normal_form
from delaylens.operators.components import connected_components
from delaylens.session import shared_dir

MIN_LENGTH = 8
#: Forms per task while they are varied: each gives a row per character.
TASK_FORMS = 5_000


def _deletions(forms: DataFrame) -> DataFrame:
    """One row per form and position: the form with that character removed."""
    variants = F.expr(
        "transform(sequence(1, char_length(nf)), "
        "i -> named_struct('pos', i, 'variant', concat(substring(nf, 1, i - 1), substring(nf, i + 1))))")
    return forms.select("nf", F.inline(variants))


def spelling_links(forms: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(src, dst) pairs of normal forms one edit apart."""
    long = forms.where(F.char_length("nf") >= min_length)
    tasks = forms.count() // TASK_FORMS + 1
    dels = _deletions(long.repartition(tasks, "nf"))
    alike = dels.repartition(tasks, "pos", "variant")
    star_centre = alike.groupBy("pos", "variant").agg(F.min("nf").alias("centre"))
    substitutions = (alike.join(star_centre, ["pos", "variant"])
                     .select(F.col("nf").alias("src"), F.col("centre").alias("dst")))
    shorter = long.select(F.col("nf").alias("variant"))
    indels = (dels.where(F.char_length("nf") > min_length).repartition(tasks, "variant").join(shorter, "variant")
              .select(F.col("nf").alias("src"), F.col("variant").alias("dst")))
    return substitutions.unionByName(indels)


def location_spelling_groups(spellings: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(Location, group_id, group_size) for every distinct non-NULL spelling."""
    shared_dir(spellings.sparkSession)
    spelled = (spellings.where(F.col("Location").isNotNull()).distinct()
               .withColumn("nf", spelling_normal_form(F.col("Location")))).checkpoint()
    forms = spelled.select("nf").distinct().checkpoint()
    comps = connected_components(forms.select(F.col("nf").alias("node")),
                                 spelling_links(forms, min_length))
    grouped = spelled.join(comps.withColumnRenamed("node", "nf"), "nf")
    groups = grouped.groupBy("component").agg(F.min("Location").alias("group_id"),
                                              F.count(F.lit(1)).alias("group_size"))
    return grouped.join(groups, "component").select("Location", "group_id", "group_size")


def raw_road_spellings(bus_raw: DataFrame, streetcar_raw: DataFrame) -> DataFrame:
    """Distinct raw location spellings of both road feeds."""
    return (bus_raw.select(F.col("location").alias("Location"))
            .unionByName(streetcar_raw.select(F.col("location").alias("Location")))
            .where(F.col("Location").isNotNull()).distinct())
