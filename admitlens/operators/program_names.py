"""Find program names that are spellings of one program.

Names that differ in case or white space have one plain form.  Two plain forms
are linked if one character inserted, deleted or replaced turns one into the
other.  Such forms share what is left after a character is taken out, so they
meet under equal keys instead of being compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from admitlens.functions.text import strip_unicode
from admitlens.operators.components import connected_components
from admitlens.session import checkpointed

# Shorter names differ too much in meaning for one character.
LEAST_CHARS = 8


def plain_form(name: str) -> Column:
    """Lower case, no white space around, one blank for each run of it inside."""
    return F.regexp_replace(strip_unicode(F.lower(F.col(name))), r"(?U)\s+", " ")


def near_forms(forms: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Links between distinct texts (``form``) that are one edit apart, enough to connect all that are.

    Each text is filed under itself and under what is left without each
    character.  A text meets those that are one character longer under its
    own key, and texts that differ in one place under that place's key.  All
    are linked to one text of the key, not to each other.
    """
    form, at = F.col("form"), F.col("at")
    rest = F.concat(F.substring(form, F.lit(1), at - 1), F.substring(form, at + 1, F.length(form)))
    shorter = forms.where(F.length("form") >= least_chars).withColumn("at", F.explode(F.sequence(F.lit(0), F.length("form"))))
    keyed = checkpointed(shorter.select("form", "at", F.md5(F.when(at == 0, form).otherwise(rest)).alias("key")))
    replaced = (keyed.where("at > 0").groupBy("key", "at").agg(F.min("form").alias("hub"), F.max("form").alias("last"))
                .where("hub != last").join(keyed, ["key", "at"]).select("form", "hub"))
    whole = keyed.where("at = 0").select("key", F.col("form").alias("hub"))
    inserted = keyed.where("at > 0").join(whole, "key").select("form", "hub")
    return replaced.unionByName(inserted).where("form != hub").distinct()


def merge_program_names(posts: DataFrame) -> DataFrame:
    """Every distinct program text with the name of its program.

    ``merged_program`` is the program's plain form with the most posts, ties
    to the first in code point order.  ``posts`` counts the text,
    ``merged_posts`` the whole program, ``spellings`` its distinct texts.
    Posts whose program is null or blank are left out.
    """
    texts = checkpointed(posts.groupBy("program").agg(F.count(F.lit(1)).alias("posts"))
                         .withColumn("form", plain_form("program")).where("form != ''"))
    forms = texts.groupBy("form").agg(F.sum("posts").alias("form_posts"), F.count(F.lit(1)).alias("texts"))
    groups = connected_components(near_forms(texts.select("form").distinct()))
    member = checkpointed(forms.join(groups.withColumnRenamed("node", "form"), "form", "left")
                          .withColumn("component", F.coalesce("component", "form")))
    programs = member.groupBy("component").agg(
        F.min_by("form", F.struct((-F.col("form_posts")).alias("fewer"), "form")).alias("merged_program"),
        F.sum("form_posts").alias("merged_posts"), F.sum("texts").alias("spellings"))
    return (texts.join(member.select("form", "component"), "form").join(programs, "component")
            .select("program", "merged_program", "posts", "merged_posts", "spellings"))
