"""Column expressions for whitespace, words, hashtags, mentions and emoji in captions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    when,
)

# Java's \w is ASCII only, and its Unicode form also matches the variation selectors that follow emoji.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Unicode emoji blocks: symbols and dingbats, flags, pictographs and faces, transport, supplemental symbols.
EMOJI_RUN_PATTERN = r"[\x{2600}-\x{27BF}\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F900}-\x{1FA6F}]+"

_QUOTED_ITEM_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
_QUOTED_LIST_PATTERN = rf"(?U)^\[\s*+(?:{_QUOTED_ITEM_PATTERN}(?:\s*+,\s*+{_QUOTED_ITEM_PATTERN})*+)?\s*+\]\s*\z"


def null_as_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace. Spark's ``trim`` does not remove tabs or line breaks."""
    return regexp_replace(text, r"(?U)^\s+|(?<=\S)\s++\z", "")


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return null_as_empty(text).rlike(r"(?U)\S")


def blank_as_null(column_name: str) -> Column:
    return when(is_not_blank(column_name), col(column_name))


def words(text: Column | str) -> Column:
    """Tokenize text into runs of Unicode letters, numbers and underscores, in order. Null yields an empty array."""
    return regexp_extract_all(null_as_empty(text), lit(WORD_PATTERN), 0)


def hashtags(text: Column | str) -> Column:
    """Extract the words that directly follow a ``#``, preserving case and duplicates."""
    return regexp_extract_all(null_as_empty(text), lit(f"#({WORD_PATTERN})"), 1)


def extract_mentions(text: Column | str) -> Column:
    """Extract the words that directly follow an ``@``, preserving case and duplicates."""
    return regexp_extract_all(null_as_empty(text), lit(f"@({WORD_PATTERN})"), 1)


def compute_caption_counts(text: Column | str) -> dict[str, Column]:
    """Compute the five caption features used by the models. Consecutive emoji count as one."""
    caption = null_as_empty(text)
    return {
        "hashtag_count": size(hashtags(text)),
        "mention_count": size(extract_mentions(text)),
        "title_length": length(caption),
        "has_question": caption.contains("?").cast("int"),
        "emoji_count": regexp_count(caption, lit(EMOJI_RUN_PATTERN)),
    }


def tag_name(title: Column | str) -> Column:
    """Normalize a hashtag title for matching against captions: trim, lowercase and remove one leading ``#``."""
    return regexp_replace(lower(trim_whitespace(title)), "^#", "")


def parse_tag_list(text: Column) -> Column:
    """Parse ``['a', "b"]`` or ``a, b`` into normalized tags. Null or a malformed bracketed list yields an empty array."""
    raw_tags = null_as_empty(text)
    quoted_items = regexp_extract_all(raw_tags, lit(_QUOTED_ITEM_PATTERN), 0)
    items = (
        when(~raw_tags.startswith("["), split(raw_tags, ","))
        .when(
            raw_tags.rlike(_QUOTED_LIST_PATTERN),
            transform(quoted_items, lambda item: substring(item, 2, length(item) - 2)),
        )
        .otherwise(array())
    )
    return array_remove(transform(items, lambda item: lower(trim_whitespace(item))), "")
