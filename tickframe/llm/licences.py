"""Licence texts and notices in documents, by digests of their canonical form.

Texts are brought to one form - lower case, no punctuation, no copyright lines,
one spelling - and whole forms are joined by digest with those of known licences.
A document is looked up as a whole, and so is each of its lines and paragraphs,
since notices mostly stand on a line or in a paragraph of their own. A licence of
several paragraphs is found where it is the whole document, not inside a longer
one. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.licence_texts import LICENCES
from tickframe.llm.shared import documents

#: Spellings that count as equal, and the one they become.
SPELLINGS = {"licence": "license", "organisation": "organization", "http ": "https ", " v2": " version 2", " v3": " version 3"}
#: A line that claims a copyright: with a sign, a year, a placeholder or nothing but a name.
#: Lines of a wrapped licence may begin with the word as well, and stay.
NAME = r"(?:(?:and|the|of|de|van|von)\s+|\p{Lu}[\p{Ll}.]\S*\s*)+$"
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:(?i:copyright)[ \t,:]*(?:(?i:\(c\)|by\b)|©|\d{4}|[<\[{]|" + NAME + r")"
                  r"|©|(?i:\(c\))[ \t]*\d{4}|(?i:all rights reserved)[^\p{L}\n]*$)[^\n]*$")
#: Known licences that every task may hold.
MOST_BROADCAST = 100_000


def canonical(text: Column) -> Column:
    """The form in which licence texts are compared."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences that come with the library."""
    return spark.createDataFrame(LICENCES, "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row for each text, paragraph or line of ``docs`` that is a known licence or notice.

    Columns ``doc_id``, ``unit`` (``text``, ``paragraph`` or ``line``), ``place``
    (number of the paragraph or line, 0 for a text) and ``licence``. Null and empty
    texts have none; a text of one line counts as a text only; repeated rows give
    repeated matches. ``licences`` has ``licence`` and ``text``; of equal texts the
    first name counts.
    """
    digest = lambda text: F.sha2(text, 256)
    known = licences.select("licence", canonical(F.col("text")).alias("form")).where("form <> ''")
    known = known.groupBy("form").agg(F.min("licence").alias("licence")).select(digest(F.col("form")).alias("digest"), "licence")
    pieces = lambda unit, cut: F.when(F.col("text").rlike(cut), F.transform(F.split("text", cut), lambda t, i: F.struct(F.lit(unit).alias("unit"), i.alias("place"), t.alias("piece"))))
    whole = F.array(F.struct(F.lit("text").alias("unit"), F.lit(0).alias("place"), F.col("text").alias("piece")))
    none = F.array().cast("array<struct<unit:string,place:int,piece:string>>")
    units = F.concat(whole, F.coalesce(pieces("paragraph", r"\r?\n[ \t]*\r?\n\s*"), none), F.coalesce(pieces("line", r"\r?\n"), none))
    rows = docs.where("text is not null").select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.*")
    forms = rows.select("doc_id", "unit", "place", digest(canonical(F.col("piece"))).alias("digest"))
    if licences.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    return forms.join(known, "digest").select("doc_id", "unit", "place", "licence")


def licence_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return find_licences(documents(spark, tables_dir), known_licences(spark))
