"""Replacing personal data by surrogates, in built-in DataFrame functions only."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import with_columns_evaluated_once
from siftwork.functions.strings import matches
from siftwork.llm.documents import ROW_KEY_COLUMNS, row_id, text_hash
from siftwork.llm.entities import (
    CALENDAR_NAMES,
    END,
    GIVEN_NAMES,
    START,
    NameLists,
    extract_person_names,
    is_name_continuation,
    is_plain_word,
    classify_mention,
    build_mention_pattern,
    canonicalize_mention,
)
from siftwork.llm.groups import broadcast_if_small, skew_aware_join
from siftwork.llm.surrogates import (
    apply_mention_format,
    is_non_card_number,
    generate_surrogate,
    permute_given_name,
)
from siftwork.operators.joins import join_lookup
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.workspace import Scratch, checkpoint

ENTITY_KEY_COLUMNS = ["kind", "value"]
CONTEXT_CHARACTERS = 60


def _assign_surrogates(
    entities: DataFrame, key: str, given_names: NameLists, scratch: Scratch
) -> DataFrame:
    """Add a unique `surrogate` to each entity. Except for listed given names, it never equals any real entity value.

    Each round generates a candidate for every unassigned entity. Candidates already in use are rejected, and
    collisions go to the entity that sorts first. Once the candidates are small enough to broadcast, the used
    values are scanned without a shuffle.
    """
    kind = F.col("kind")
    value = F.col("value")
    first_entity = F.min(F.struct(*ENTITY_KEY_COLUMNS, "size")).alias("entity")
    permuted_name = permute_given_name(value, key, given_names.values())
    assigned = entities.where(kind == "given_name").withColumn(
        "surrogate", permuted_name
    )
    pending = entities.where(kind != "given_name")
    for attempt in count():
        if pending.isEmpty():
            return scratch.save(assigned)
        used_values = entities.select(value.alias("surrogate")).union(
            assigned.select("surrogate")
        )
        candidates = pending.withColumn(
            "surrogate", generate_surrogate(kind, value, key, given_names, attempt)
        )
        unique_candidates = scratch.save(
            candidates.groupBy("surrogate").agg(first_entity)
        )
        collisions = used_values.join(
            broadcast_if_small(unique_candidates.select("surrogate")),
            "surrogate",
            "left_semi",
        )
        accepted = scratch.save(
            unique_candidates.join(collisions, "surrogate", "left_anti").select(
                "entity.*", "surrogate"
            )
        )
        assigned = assigned.unionByName(accepted)
        pending = scratch.save(pending.join(accepted, ENTITY_KEY_COLUMNS, "left_anti"))


def _extract_corpus_names(
    texts: DataFrame,
    listed_names: list[str],
    known_names: DataFrame | None,
    scratch: Scratch,
) -> DataFrame | None:
    """Return each `word` identified as a person name in the corpus, with its `name_kind` and an `ordinary` flag.

    A word is ordinary if it is a calendar name, or if more texts contain it in lower case than identify it as a
    name. Returns None if there are no names.
    """
    detected = texts.select(F.inline(extract_person_names(F.col("text"), listed_names)))
    detected = (
        detected
        if known_names is None
        else detected.union(known_names.select("word", "role"))
    )
    gender = F.mode(F.nullif("role", F.lit("family")), deterministic=True).alias(
        "gender"
    )
    names = scratch.save(
        detected.groupBy(F.lower("word").alias("word")).agg(
            gender, F.count("*").alias("announced")
        )
    )
    if names.isEmpty():
        return None
    lowercase_words = texts.select(
        F.explode(F.array_distinct(matches("text", rf"{START}\p{{Ll}}++{END}"))).alias(
            "word"
        )
    )
    name_counts = names.join(lowercase_words.groupBy("word").count(), "word", "left")
    word = F.col("word")
    role = F.when(word.isin(listed_names), "given").otherwise(
        F.coalesce("gender", F.lit("family"))
    )
    is_ordinary = word.isin(*CALENDAR_NAMES) | (
        F.coalesce("count", F.lit(0)) > F.col("announced")
    )
    kind = F.concat(role, F.lit("_name"))
    return scratch.save(
        name_counts.select(
            "word", kind.alias("name_kind"), is_ordinary.alias("ordinary")
        )
    )


def _extract_mentions(
    texts: DataFrame, pattern: str, names: DataFrame | None
) -> DataFrame:
    """Return one row per entity `mention`, with its `kind` and its index (`place`) among the text's regex matches."""
    exploded_matches = F.posexplode(matches("text", pattern)).alias("place", "mention")
    mention = F.col("mention")
    if names is None:
        return with_columns_evaluated_once(
            texts.select(*ROW_KEY_COLUMNS, exploded_matches),
            kind=classify_mention(mention),
        )

    def with_context(word: Column, index: Column) -> Column:
        preceding_text = F.concat_ws(
            "", F.get("found", index - 1), F.col("gaps")[index]
        )
        return F.struct(
            index.alias("place"),
            word.alias("mention"),
            F.right(preceding_text, F.lit(CONTEXT_CHARACTERS)),
        )

    split_texts = with_columns_evaluated_once(
        texts, found=matches("text", pattern), gaps=F.split("text", pattern)
    )
    candidates = split_texts.select(
        *ROW_KEY_COLUMNS,
        F.inline(F.transform("found", with_context)).alias(
            "place", "mention", "before"
        ),
    )
    joined = join_lookup(
        candidates.withColumn("word", F.lower(mention)), names, ["word"]
    )
    is_name = F.col("name_kind").isNotNull() & (
        ~F.col("ordinary") | is_name_continuation(F.col("before"))
    )
    is_structured = ~is_plain_word(mention, F.col("before"))
    kind = F.when(is_structured, classify_mention(mention)).otherwise(
        F.col("name_kind")
    )
    return with_columns_evaluated_once(
        joined.where(is_structured | is_name), kind=kind
    ).select(*ROW_KEY_COLUMNS, "place", "mention", "kind")


def _replace_mentions(pattern: str) -> Column:
    """Rebuild `text` with surrogates for the matches in the `replaced` map, leaving other matches unchanged."""
    originals = F.map_from_entries(
        F.transform(matches("text", pattern), lambda word, index: F.struct(index, word))
    )
    substituted = F.map_zip_with(
        originals, "replaced", lambda _, old, new: F.coalesce(new["surrogate"], old)
    )
    segments = F.zip_with(
        F.split("text", pattern),
        F.map_values(substituted),
        lambda gap, word: F.concat_ws("", gap, word),
    )
    return F.array_join(segments, "")


def replace_personal_data(
    docs: DataFrame,
    key: str,
    given_names: NameLists = GIVEN_NAMES,
    known_names: DataFrame | None = None,
) -> DataFrame:
    """Pseudonymise names, street, e-mail and network addresses, phone, card, account and ID numbers, and secrets.

    Returns one row per input row with `doc_id`, the rewritten `text`, `n_replaced` and `replacements` (the kind
    and surrogate of each mention, in order). All mentions of an entity get the same surrogate regardless of
    document, case or digit grouping, and distinct entities get distinct surrogates. The mapping depends only on
    `key` and on the set of entities in the input.

    A word identified as a name in any text, or listed in `known_names` (columns `word` and `role`: female, male or
    family), is replaced wherever it is capitalised. If it is also an ordinary word, it must follow a title or a name.

    Texts without entities are returned unchanged, null texts stay null, and duplicate rows get identical output.
    The key can be recovered from the query plan, so treat the session's logs as equally sensitive.
    """
    listed_names = [name.lower() for names in given_names.values() for name in names]
    texts = repartition_for_parallelism(docs).select(
        "doc_id", row_id(), text_hash(), "text"
    )
    mention = F.col("mention")
    kind = F.col("kind")
    with Scratch(docs.sparkSession) as scratch:
        names = _extract_corpus_names(texts, listed_names, known_names, scratch)
        pattern = build_mention_pattern(with_names=names is not None)
        is_pii = F.when(
            (kind == "card") & mention.rlike("^[0-9]+$"), ~is_non_card_number(mention)
        ).otherwise(True)
        mentions = scratch.save(
            _extract_mentions(texts, pattern, names).withColumn(
                "value", canonicalize_mention(mention, kind)
            )
        )
        mentions = mentions.where(is_pii)
        entities = scratch.save(
            mentions.groupBy(ENTITY_KEY_COLUMNS).agg(F.count("*").alias("size"))
        )
        surrogates = _assign_surrogates(entities, key, given_names, scratch)
        mentions = skew_aware_join(
            mentions, surrogates, ENTITY_KEY_COLUMNS, [*ROW_KEY_COLUMNS, "place"]
        )
        formatted = apply_mention_format(
            mention, kind, F.col("value"), F.col("surrogate")
        ).alias("surrogate")
        sorted_entries = F.array_sort(
            F.collect_set(
                F.struct("place", F.struct("kind", formatted).alias("replacement"))
            )
        )
        replacement_maps = checkpoint(
            mentions.groupBy(ROW_KEY_COLUMNS).agg(
                F.map_from_entries(sorted_entries).alias("replaced")
            )
        )

    replacements = F.coalesce(F.map_values("replaced"), F.array())
    return texts.join(
        broadcast_if_small(replacement_maps), ROW_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        F.when(F.col("replaced").isNull(), F.col("text"))
        .otherwise(_replace_mentions(pattern))
        .alias("text"),
        F.size(replacements).alias("n_replaced"),
        replacements.alias("replacements"),
    )
