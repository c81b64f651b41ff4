"""Named entity recognition for people, firms and places in headlines.

The name dictionary is learned from sentence-case titles, where a mention is a sequence of
capitalized words. Corpus-wide statistics determine whether its first word is just a common word
starting a sentence, whether it tends to follow prepositions of place, and whose surname it is.
Titles in upper, lower or title case are then matched against the learned names. If editors have
annotated names in some titles, entity types for all names are learned from those annotations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    left,
    length,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    struct,
    substring_index,
    to_date,
    trim,
    when,
)

from wiredesk.functions.values import digest
from wiredesk.models.name_kinds import classify_entity_types
from wiredesk.operators.reuse import stored, with_column_evaluated_once
from wiredesk.operators.skew import salted_left_join

# English word lists: firm name suffixes, place name prefixes, prepositions of place, words that
# stay lowercase in title case, and common headline openers that are not names.
FIRM_SUFFIXES = "Bank Co. Corp Group Holdings Inc Labs Ltd Motors Systems".split()
PLACE_PREFIXES = "Cape East Fort Lake Mount New North Port San South West".split()
PLACE_PREPOSITIONS = "across around at from in near outside".split()
MINOR_WORDS = "a an and as at but by for from in into of on or over the to with".split()
HEADLINE_PREFIXES = "after analysis breaking exclusive how inside live opinion what when who why".split()

# A name is a place if at least this fraction of its mentions follow a preposition of place.
_PLACE_RATIO_THRESHOLD = 0.2

_LETTER = r"[\p{L}\p{M}\p{N}]"
_NAME_WORD = r"\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)*+"
_PREPOSITION = "|".join(PLACE_PREPOSITIONS)
# Sentence-initial words are tagged with a leading caret, since they are always capitalized.
_SENTENCE_START = r"""(?:\A[^\p{L}\p{N}]*+|(?<! Co)[:.!?] ["“']?+|["“])(?=\p{Lu})"""
_MENTION = rf"(?<!{_LETTER})(?:\^|(?:{_PREPOSITION}) )?{_NAME_WORD}(?: {_NAME_WORD})*+(?: & Co\.)?"
_SENTENCE_CASE = rf"(?s)\A(?=.*\p{{Lu}}).* (?!(?:{'|'.join(MINOR_WORDS)})\b)\p{{Ll}}"
_INNER_WORD = rf"(?<!{_LETTER}|\^)\p{{L}}[\p{{L}}\p{{M}}]*+"
_TOKEN = rf"{_LETTER}++|\S"


def count_daily_mentions(
    articles: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return the `entity_type` and distinct article count (`mentions`) per day and `entity`.

    The type is `person`, `firm` or `place`, learned from the `marks` annotations in `labels`.
    Without usable annotations, a rule-based fallback classifies most single words as `other`. A
    surname resolves to a full name if it matches exactly one person. A source name at the end of a
    title is not counted as a mention.
    """
    titles = stored(_normalize_titles(articles), "titles")
    tagged_titles = titles.where("in_sentence_case").withColumn(
        "title", regexp_replace("title", _SENTENCE_START, "$0^")
    )
    mention = explode(regexp_extract_all("title", lit(_MENTION), 0))
    candidates = stored(
        tagged_titles.select("published_day", "article", mention.alias("found")),
        "mentions",
    )
    surface_forms = stored(
        _extract_names(
            candidates.groupBy("found").count(), _find_common_words(tagged_titles)
        ),
        "names",
    )

    pattern_matches = salted_left_join(
        candidates, surface_forms.select("found", "name"), "found", ["article"]
    )
    dictionary_matches = _match_known_names(
        titles.where("NOT in_sentence_case"), surface_forms.where("NOT is_ambiguous")
    )
    mentions = (
        pattern_matches.select(dictionary_matches.columns)
        .dropna(subset="name")
        .union(dictionary_matches)
    )
    names = _classify_names_by_rule(surface_forms)
    if labels is not None:
        predictions = classify_entity_types(
            _extract_name_features(tagged_titles, surface_forms), labels
        ).withColumnRenamed("kind", "learnt")
        entity_type = when(col("kind") == "firm", "firm").otherwise(
            coalesce("learnt", "kind")
        )
        names = stored(
            names.join(predictions, "name", "left").withColumn("kind", entity_type),
            "kinds",
        )
    return (
        salted_left_join(
            stored(mentions, "mentions"), _resolve_entities(names), "name", ["article"]
        )
        .groupBy("published_day", "entity", "entity_type")
        .agg(count_distinct("article").alias("mentions"))
    )


def _normalize_titles(articles: DataFrame) -> DataFrame:
    """Deduplicate titles per day and article, normalize whitespace and strip " - Source"."""
    valid_df = articles.dropna(subset=["title", "publishedat", "url"])
    day = to_date("publishedat").alias("published_day")
    article_key = digest("url").alias("article")
    normalized_title = trim(
        regexp_replace("title", r"[\s\u00a0]{2,}+|[\t-\r\u00a0]", " ")
    )
    titles = (
        valid_df.select(day, article_key, "title")
        .distinct()
        .withColumn("title", normalized_title)
    )

    suffix = substring_index("title", " - ", -1)
    sources = articles.select(lower(trim("source")).alias("ending")).distinct()
    titles = salted_left_join(
        stored(titles.withColumn("ending", lower(suffix)), "titles"),
        sources.withColumn("signed", lit(True)),
        "ending",
        ["article"],
    )
    stripped_title = left("title", length("title") - length(suffix) - len(" - "))
    title = when(col("signed"), stripped_title).otherwise(col("title"))
    in_sentence_case = title.rlike(_SENTENCE_CASE).alias("in_sentence_case")
    return titles.select(
        "published_day", "article", title.alias("title"), in_sentence_case
    )


def _find_common_words(tagged_titles: DataFrame) -> DataFrame:
    """Return words that are more often lowercase than capitalized when not starting a sentence."""
    occurrences = tagged_titles.select(
        explode(regexp_extract_all("title", lit(_INNER_WORD), 0))
    )
    seed_words = tagged_titles.sparkSession.range(1).select(
        explode(lit(MINOR_WORDS + HEADLINE_PREFIXES))
    )
    is_lowercase = (col("col") == lower("col")).cast("int")
    words = occurrences.union(seed_words).groupBy(lower("col").alias("word"))
    common_words = words.agg((avg(is_lowercase) > 0.5).alias("is_ordinary")).where(
        "is_ordinary"
    )
    return common_words.where(~col("word").isin(*map(str.lower, PLACE_PREFIXES)))


def _extract_names(mention_counts: DataFrame, common_words: DataFrame) -> DataFrame:
    """Extract `name` from `found`, stripping a leading preposition or sentence-initial common word.

    `is_ambiguous` flags names that differ from a common word only by capitalization.
    """
    name = regexp_replace("found", r"\A(?:\^|\p{Ll}++ )", "")
    candidates = mention_counts.withColumns(
        {
            "name": name,
            "located": when(col("found").rlike(r"\A\p{Ll}"), col("count")).otherwise(0),
            "word": lower(substring_index(name, " ", 1)),
        }
    )
    is_common_word = col("is_ordinary").isNotNull()
    remaining_words = regexp_extract("name", r" (\p{Lu}.*)", 1)
    trimmed_name = when(
        is_common_word & col("found").startswith("^"), remaining_words
    ).otherwise(col("name"))
    return (
        salted_left_join(candidates, common_words, "word", ["found"])
        .withColumns(
            {
                "name": trimmed_name,
                "is_ambiguous": is_common_word & ~col("name").contains(" "),
            }
        )
        .where(~col("name").isin("", *FIRM_SUFFIXES, *PLACE_PREFIXES))
        .select("found", "name", "count", "located", "is_ambiguous")
    )


def _match_known_names(titles: DataFrame, surface_forms: DataFrame) -> DataFrame:
    """Match known names in titles case-insensitively, dropping matches nested in longer ones."""
    name_tokens = regexp_extract_all(lower("name"), lit(_TOKEN), 0)
    names = surface_forms.groupBy(name_tokens.alias("run")).agg(
        F.max(struct("count", "name"))["name"].alias("name")
    )
    ngram_sizes = [size for (size,) in names.select(F.size("run")).distinct().collect()]

    title_tokens = regexp_extract_all(lower("title"), lit(_TOKEN), 0)
    token_positions = with_column_evaluated_once(titles, "tokens", title_tokens).select(
        "published_day",
        "article",
        digest("title").alias("title"),
        "tokens",
        posexplode("tokens"),
    )
    ngram = explode(
        array(*(F.slice("tokens", col("pos") + 1, size) for size in ngram_sizes or [1]))
    )
    ngrams = token_positions.select(
        "published_day", "article", "title", "pos", ngram.alias("run")
    )
    matches = salted_left_join(ngrams, names, "run", ["article"]).dropna(subset="name")

    end = col("pos") + F.size("run")
    title_window = Window.partitionBy("published_day", "article", "title").orderBy(
        "pos", end.desc()
    )
    max_previous_end = F.max(end).over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = matches.withColumn(
        "is_longest", end > coalesce(max_previous_end, lit(0))
    )
    return flagged_df.where("is_longest").select("published_day", "article", "name")


def _extract_name_features(
    tagged_titles: DataFrame, surface_forms: DataFrame
) -> DataFrame:
    """Return the features (`cue`) of each `name`: adjacent words, mention position, first word."""
    indexed_mention = posexplode(regexp_extract_all("title", lit(_MENTION), 0)).alias(
        "turn", "found"
    )
    mentions = with_column_evaluated_once(
        tagged_titles, "gaps", split("title", _MENTION)
    ).select("gaps", indexed_mention)
    left_context = concat(
        get("gaps", "turn"), regexp_extract("found", r"\A\p{Ll}*+", 0)
    )
    feature_exprs = {
        "before": substring_index(rtrim(left_context), " ", -1),
        "after": substring_index(ltrim(get("gaps", col("turn") + 1)), " ", 1),
        "turn": concat_ws(" of ", col("turn") + 1, F.size("gaps") - 1),
        "opening": regexp_extract("found", r"(\p{Lu}\S*+) ", 1),
    }
    feature = explode(
        array(
            *(concat(lit(f"{prefix} "), expr) for prefix, expr in feature_exprs.items())
        )
    )
    mention_features = mentions.select("found", feature.alias("cue")).distinct()
    return (
        mention_features.join(surface_forms, "found").select("name", "cue").distinct()
    )


def _classify_names_by_rule(surface_forms: DataFrame) -> DataFrame:
    """Assign each `name` an entity type (`kind`) based on its words and preceding prepositions."""
    name = col("name")
    first_word = substring_index(name, " ", 1)
    last_word = substring_index(name, " ", -1)
    meets_place_threshold = F.sum("located") >= _PLACE_RATIO_THRESHOLD * F.sum("count")
    is_place = first_word.isin(*PLACE_PREFIXES) | meets_place_threshold
    entity_type = (
        when(last_word.isin(*FIRM_SUFFIXES), "firm")
        .when(is_place, "place")
        .when(name.contains(" "), "person")
        .otherwise("other")
    )
    return surface_forms.groupBy("name").agg(entity_type.alias("kind"))


def _resolve_entities(names: DataFrame) -> DataFrame:
    """Resolve each `name` and `kind` to a canonical `entity` and `entity_type`."""
    name = col("name")
    people = names.where((col("kind") == "person") & name.contains(" ")).select(
        substring_index(name, " ", -1).alias("name"), name.alias("full_name")
    )
    surnames = people.groupBy("name").agg(
        count("*").alias("bearers"), F.min("full_name").alias("full_name")
    )

    is_surname = col("kind").isin("other", "person") & col("bearers").isNotNull()
    return names.join(surnames, "name", "left").select(
        "name",
        when(is_surname & (col("bearers") == 1), col("full_name"))
        .otherwise(name)
        .alias("entity"),
        when(is_surname, "person").otherwise(col("kind")).alias("entity_type"),
    )
