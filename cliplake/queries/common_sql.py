"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favour simplicity over speed and share no constants with the Spark code, so a bug in either
implementation shows up as a result mismatch.
"""

RATE_TYPE = "DECIMAL(6,4)"
MONEY_TYPE = "DECIMAL(15,2)"
WORD_PATTERN = r"[\pL\pN_]+"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

LIVE_VIDEOS = """
SELECT v.*, c.unique_id, c.display_name, c.follower_count_num
FROM videos v JOIN creators c USING (influencer_id) WHERE is_delete = 0"""

LATEST_SNAPSHOT_PER_VIDEO = """
SELECT * FROM metric_snapshots
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_at DESC, snapshot_id DESC) = 1"""

ACCOUNTS = """
SELECT user_id, influencer_id, tracking_type FROM tracked_accounts SEMI JOIN creators USING (influencer_id)
WHERE is_active = 1
QUALIFY row_number() OVER (PARTITION BY user_id, influencer_id ORDER BY
    CASE tracking_type WHEN 'own' THEN 1 WHEN 'competitor' THEN 2 WHEN 'inspiration' THEN 3 ELSE 4 END, tracking_id) = 1
"""


def trim(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def is_not_blank(text: str) -> str:
    return rf"regexp_matches(coalesce({text}, ''), '\S')"


def tier_case(value: str, default: str, **thresholds: float) -> str:
    when_clauses = " ".join(
        f"WHEN {value} >= {threshold} THEN '{tier}'"
        for tier, threshold in thresholds.items()
    )
    return f"CASE {when_clauses} ELSE {default} END"


def competition(video_count: str) -> str:
    return tier_case(
        video_count, "'low'", extreme=10_000_000, high=1_000_000, medium=100_000
    )


def summary_revenue_tier(revenue: str) -> str:
    return tier_case(
        revenue, "'no_sales'", top=10_000, high=1_000, medium=100, low=0.01
    )


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN TRY_CAST({text} AS DECIMAL(38,12)) END"


def _parse_abbreviated_number(text: str) -> str:
    numeric_text = "regexp_replace(t, '[KMB]$', '')"
    multiplier = "CASE right(t, 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END"
    return f"list_transform([replace({trim(text)}, ',', '')], lambda t: TRY({number(numeric_text)} * {multiplier}))[1]"


def count(text: str) -> str:
    return f"coalesce(TRY_CAST(trunc({_parse_abbreviated_number(text)}) AS BIGINT), 0)"


def parse_usd(text: str) -> str:
    amount_text = f"replace({text}, '$', '')"
    return f"coalesce(TRY_CAST({_parse_abbreviated_number(amount_text)} AS {MONEY_TYPE}), 0)::{MONEY_TYPE}"


def rate(text: str) -> str:
    numeric_text = trim(f"regexp_replace({text}, '[,%]', '', 'g')")
    return f"coalesce(TRY_CAST({number(numeric_text)} * 0.01 AS {RATE_TYPE}), 0)::{RATE_TYPE}"


def detect_currency(text: str) -> str:
    return f"""CASE WHEN contains({text}, 'Rp') THEN 'IDR' WHEN regexp_matches({text}, '[¥￥]') THEN 'JPY'
        WHEN contains({text}, '$') THEN 'USD' ELSE 'UNKNOWN' END"""


def parse_local_amount(text: str) -> str:
    return parse_usd(
        f"if(contains({text}, 'Rp'), replace({text}, 'Rp', ''), regexp_replace({text}, '[¥￥]', '', 'g'))"
    )


def parse_integer(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\s*[+-]?\d+\s*') THEN TRY_CAST({trim(text)} AS BIGINT) END"


def parse_duration(text: str) -> str:
    minutes, seconds = (
        rf"TRY_CAST('0' || regexp_extract({text}, '(\d+){unit}', 1) AS BIGINT)"
        for unit in "ms"
    )
    total_seconds = f"TRY(60 * {minutes} + {seconds})"
    return (
        f"coalesce(if({total_seconds} = 0, {parse_integer(text)}, {total_seconds}), 0)"
    )


def parse_feed_timestamp(text: str) -> str:
    time_pattern = r" \d\d?:\d\d?:\d\d?"
    timestamp_pattern = rf"\d{{4}}(-\d\d?-\d\d?({time_pattern}(\.\d{{1,6}})?)?|/\d\d?/\d\d?({time_pattern})?)"
    formats = "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']"
    return f"""CASE WHEN regexp_full_match({trim(text)}, '{timestamp_pattern}')
        THEN try_strptime(replace({trim(text)}, '/', '-'), {formats}) END"""


def extract_caption_tags(text: str, prefix: str = "#") -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{prefix}({WORD_PATTERN})', 1)"


def caption_counts(text: str) -> str:
    emoji_pattern = r"[\x{2600}-\x{27BF}\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F900}-\x{1FA6F}]+"
    return f"""
        length(coalesce({text}, ''))::INT AS title_length, len({extract_caption_tags(text)})::INT AS hashtag_count,
        len({extract_caption_tags(text, "@")})::INT AS mention_count,
        len(regexp_extract_all(coalesce({text}, ''), '{emoji_pattern}'))::INT AS emoji_count,
        contains(coalesce({text}, ''), '?')::INT AS has_question"""


def tag_name(title: str) -> str:
    return f"regexp_replace(lower({trim(title)}), '^#', '')"


def divide_half_up(numerator: str, divisor: str, precision: int, scale: int) -> str:
    """Build SQL for exact division of a decimal (scale at most 8) by a positive integer, rounded half up."""
    scaled_numerator = f"(abs({numerator})::DECIMAL(29,8) * 100000000::DECIMAL(9,0))::HUGEINT * {10**scale}"
    scaled_divisor = f"({divisor})::HUGEINT * 100000000"
    scaled_quotient = f"(sign({numerator}) * ((2 * {scaled_numerator} + {scaled_divisor}) // (2 * {scaled_divisor})))::DECIMAL(28,0)"
    return (
        f"({scaled_quotient} * {10.0**-scale:.{scale}f})::DECIMAL({precision},{scale})"
    )


def classify_texts(
    texts_sql: str, brief_weight: float = 1.0, fallback: str = "NULL"
) -> str:
    """Build SQL that adds ``category``, ``score`` and ``confidence_score`` to ``texts_sql`` (id, title, brief, tags)."""
    return f"""
    WITH texts AS ({texts_sql}),
    categories AS (
        SELECT category, row_number() OVER (ORDER BY min(priority), category) - 1 AS place
        FROM category_lexicon GROUP BY category),
    tokens AS (
        SELECT id, weight, unnest(regexp_extract_all(lower(piece), '{WORD_PATTERN}')) AS keyword
        FROM (
            SELECT id, unnest([title, brief, tags]) AS piece, unnest([1.5, {brief_weight}, 2.0]) AS weight
            FROM texts)),
    winners AS (
        SELECT id, category, sum(weight)::DOUBLE AS total
        FROM tokens JOIN (SELECT DISTINCT keyword, category FROM category_lexicon) USING (keyword)
        JOIN categories USING (category)
        GROUP BY id, category, place QUALIFY row_number() OVER (PARTITION BY id ORDER BY total DESC, place) = 1)
    SELECT t.*, coalesce(w.category, {fallback}, c.category) AS category, coalesce(total, 0) AS score,
        least(0.70 + 0.05 * coalesce(total, 0), 0.999999) AS confidence_score
    FROM texts t LEFT JOIN winners w USING (id)
    JOIN categories c
        ON c.place = ('0x' || md5(concat(title, '_', brief))[:8])::BIGINT % (SELECT count(*) FROM categories)
    """


def classify_feed_records(
    feed_table: str, *, hashtags: bool, fallback: str = "NULL"
) -> str:
    tags_expr = (
        f"array_to_string({extract_caption_tags('video_title')}, ' ')"
        if hashtags
        else "''"
    )
    texts_sql = f"SELECT *, arrival_id AS id, video_title AS title, video_title_brief AS brief, {tags_expr} AS tags FROM {feed_table}"
    return classify_texts(texts_sql, fallback=fallback)


STOP_WORDS = "yang dengan untuk dari pada dalam atau akan bisa agar lebih kamu kita with from this that into"
RULE_STOP_WORDS = (
    "yang dari untuk dengan atau pada were akan bisa kamu kita mereka dong"
)


def rank_keywords(group_key: str, stop_words: str = STOP_WORDS) -> str:
    return f"""
    SELECT {group_key}, (row_number() OVER (PARTITION BY {group_key} ORDER BY count(*) DESC, keyword))::INT AS rank_position,
        keyword, count(*) AS occurrences
    FROM (SELECT {group_key}, unnest(regexp_extract_all(lower(title_brief), '[a-z0-9À-ÿ]+')) AS keyword FROM ({LIVE_VIDEOS}))
    WHERE length(keyword) >= 4 AND NOT list_contains(string_split('{stop_words}', ' '), keyword)
    GROUP BY {group_key}, keyword QUALIFY rank_position <= 8"""
