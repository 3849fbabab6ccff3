"""Made-up documents with the oddities that every operator must bear."""

from pyspark.sql import functions as F

PROSE = "the quick brown fox jumps over a lazy dog while seven wizards mix potions under bright northern lights and nobody dares to ask why"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    """One row per text; ids follow the order."""
    return spark.createDataFrame([(i, t, lang, "made-up", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def odd_documents(spark):
    """Null, empty, blank, one-word, very long and repeated texts, repeated rows, and clashing extra columns."""
    texts = [None, "", " \n\t ", "word", PROSE, PROSE, PROSE.upper() + ".", "x" * 100_000, " ".join([PROSE] * 400), "é 日本 \n\n ٣ 😀"]
    rows = documents(spark, texts)
    return rows.union(rows.where("doc_id = 4")).withColumns({c: F.lit(-1) for c in ("kept", "component", "key", "n", "item_id", "value", "line", "_id", "score")})
