"""Template-based line deduplication using only DataFrame functions.

Lines are parsed like log messages, with a fixed-depth tree (after He et al., "Drain", 2017).
Obviously variable tokens, such as numbers and addresses, are masked as `<*>`. The tree branches on
token count and then on the leading tokens. Within a leaf, lines vote on each position: a line
keeps its most widely shared tokens, and the rest are masked as `<*>` too. For example,
"Posted by Ann in the forum" and "Posted by Bo in the forum" share a template. Voting replaces
Drain's line-by-line merging, so the result does not depend on line order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow.distributed.joins import salted_join
from junctionflow.llm.joins import salted_join_by_count, row_struct
from junctionflow.llm.runtime import stored

_WILDCARD = "<*>"

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Matches tokens containing a digit, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])(?=[^ ]*?(?:[0-9@]|://))[^ ]+"
_NEEDS_MASKING_PATTERN = r"[0-9@/\x09-\x0D]"


@dataclass(frozen=True)
class TemplateRule:
    """Settings for parsing lines and deciding when a template counts as recurring.

    depth: the number of leading tokens the tree branches on.
    similarity: the minimum fraction of a line's remaining tokens that its template must retain.
    min_documents: the minimum number of distinct texts a template must occur in.
    short_tokens, min_documents_if_short: templates with at most `short_tokens` constant tokens can
        recur by chance, so they use `min_documents_if_short` as their threshold instead.
    keep_first: whether the text with the smallest id keeps its lines, so that a duplicated passage
        is reduced to one instance rather than removed entirely.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 2
    short_tokens: int = 3
    min_documents_if_short: int = 10
    keep_first: bool = True

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.fewest_documents < 2:
            raise ValueError(f"no template can recur under {self}")

    @property
    def fewest_documents(self) -> int:
        return min(self.min_documents, self.min_documents_if_short)


def drop_recurring_lines(
    docs: DataFrame,
    rule: TemplateRule = TemplateRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove recurring lines from each text, keeping all rows and columns.

    Adds `dropped_lines`, the zero-based numbers of the removed lines, replacing any column of that
    name. Lines are split on \\n. The remaining lines keep their order and exact content, and blank
    lines are never removed. A text may become empty, and a null text stays null. Rows with the same
    text count as one document and are treated alike: exact duplicates are left for document-level
    deduplication. Null ids sort last.
    """
    lines = _extract_lines(docs, rule, id_column, text_column)
    line_metadata = stored(lines.drop("masked"))
    shared_lines = stored(_filter_shared_leaves(line_metadata, rule))
    templates = stored(
        _infer_templates(_find_template_candidates(lines, shared_lines), rule)
    )
    lines_to_drop = stored(_find_recurring_lines(shared_lines, templates, rule))

    rows = docs.select(*_document_keys(id_column, text_column), row_struct())
    joined = rows.join(lines_to_drop, ["document", "content"], "left")
    text = F.col("row")[text_column]
    line_numbers = F.col("numbers")
    cleaned = F.when(line_numbers.isNull(), text).otherwise(
        _remove_lines(text, line_numbers)
    )
    row = F.col("row").withField(f"`{text_column}`", cleaned)
    row = row.withField(
        "dropped_lines", F.coalesce(line_numbers, F.array().cast("array<int>"))
    )
    return joined.select(row.alias("row")).select("row.*")


def _document_keys(id_column: str, text_column: str) -> tuple[Column, Column]:
    """Return the join keys: `document`, a hash of the id, and `content`, a hash of the text."""
    return F.xxhash64(id_column).alias("document"), F.xxhash64(text_column).alias(
        "content"
    )


def _extract_lines(
    docs: DataFrame, rule: TemplateRule, id_column: str, text_column: str
) -> DataFrame:
    """Return a row per non-blank line with its `masked` text, that text's hash and its tree leaf."""
    keyed = docs.select(
        F.col(id_column).alias("id"),
        *_document_keys(id_column, text_column),
        F.split(text_column, "\n").alias("lines"),
    )
    raw = keyed.select(
        "id", "document", "content", F.posexplode("lines").alias("number", "raw")
    )

    line = F.col("raw")
    normalised = F.trim(F.regexp_replace(line, _WHITESPACE_PATTERN, " "))
    can_skip_masking = ~(line.rlike(_NEEDS_MASKING_PATTERN) | line.contains("  "))
    with_wildcards = F.regexp_replace(normalised, _VARIABLE_TOKEN_PATTERN, _WILDCARD)
    mask_expr = F.when(can_skip_masking, F.trim(line)).otherwise(with_wildcards)
    # Wrap the expression in a generator so Spark evaluates it once per line, not once per use below.
    lines = raw.select("*", F.explode(F.array(mask_expr)).alias("masked")).drop("raw")

    masked = F.col("masked")
    token_count = _count_occurrences(masked, " ") + 1
    non_blank = lines.filter(masked != "").withColumn("tokens", token_count)
    return non_blank.withColumns(
        {
            "line": F.xxhash64(masked),
            "leaf": F.xxhash64("tokens", F.substring_index(masked, " ", rule.depth)),
            "constants": F.col("tokens") - _count_occurrences(masked, _WILDCARD),
        }
    ).drop("tokens")


def _count_occurrences(text: Column, part: str) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part)))
    return (removed_bytes / len(part)).cast("int")


def _filter_shared_leaves(line_metadata: DataFrame, rule: TemplateRule) -> DataFrame:
    """Select lines in leaves shared by several texts. Most lines are singletons and cannot recur."""
    leaves = line_metadata.groupBy("leaf").agg(
        F.count("*").alias("lines"),
        (F.min("content") != F.max("content")).alias("is_shared"),
        (F.min("line") != F.max("line")).alias("is_contested"),
    )
    shared_leaves = leaves.filter(
        F.col("is_shared") & (F.col("lines") >= rule.fewest_documents)
    )
    shared_leaves = stored(shared_leaves.select("leaf", "is_contested"))
    return salted_join(line_metadata, shared_leaves, ["leaf"], "document")


def _find_template_candidates(lines: DataFrame, shared_lines: DataFrame) -> DataFrame:
    """Return the masked text of each distinct line in leaves with more than one distinct line."""
    join_keys = ["line", "document"]
    representatives = (
        shared_lines.filter("is_contested")
        .groupBy("line")
        .agg(F.min("document").alias("document"))
    )
    candidates = lines.select(*join_keys, "leaf", "masked").join(
        representatives, join_keys, "left_semi"
    )
    return stored(candidates.select("line", "leaf", "masked").distinct())


def _infer_templates(lines: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the `template` and its constant token count for each line where voting finds one."""
    tokens = lines.select("line", "leaf", F.split("masked", " ").alias("tokens"))
    cells = tokens.select(
        "line", "leaf", F.posexplode("tokens").alias("position", "token")
    ).filter(F.col("position") >= rule.depth)
    cells = cells.select(
        "line", "position", F.xxhash64("leaf", "position", "token").alias("cell")
    )
    votes = stored(
        cells.groupBy("cell").agg(F.count("*").alias("votes")).filter("votes > 1")
    )
    ranking = F.sort_array(F.collect_list(F.struct("votes", "position")), asc=False)
    cell_votes = salted_join_by_count(cells, votes, "cell", "votes", "line")
    ranked = tokens.join(
        cell_votes.groupBy("line").agg(ranking.alias("ranking")), "line"
    )

    # The threshold (`bar`) is the vote count of the lowest-ranked token the template must retain.
    min_tokens = F.ceil(
        F.round((F.size("tokens") - rule.depth) * rule.similarity, 9)
    ).cast("int")
    with_threshold = ranked.withColumn("bar", F.get("ranking", min_tokens - 1)["votes"])
    top_positions = F.filter("ranking", lambda cell: cell["votes"] >= F.col("bar"))[
        "position"
    ]
    positions = F.concat(
        F.sequence(F.lit(0), F.lit(rule.depth - 1)), F.sort_array(top_positions)
    )
    constant_positions = F.filter(
        positions, lambda pos: F.get("tokens", pos) != _WILDCARD
    )
    matched = with_threshold.filter(F.col("bar").isNotNull()).withColumn(
        "kept", constant_positions
    )
    template = F.xxhash64(
        "leaf", "kept", F.transform("kept", lambda pos: F.get("tokens", pos))
    )
    return matched.select(
        "line", template.alias("template"), F.size("kept").alias("template_size")
    )


def _find_recurring_lines(
    shared_lines: DataFrame, templates: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return, per document, the `numbers` of the lines to drop because their template recurs."""
    lines = salted_join(shared_lines, templates, ["line"], "document", "left").select(
        "id",
        "document",
        "content",
        "number",
        F.coalesce("template", "line").alias("template"),
        F.coalesce("template_size", "constants").alias("constants"),
    )
    lines = stored(lines)
    texts = lines.groupBy("template", "constants", "content").agg(
        F.min("id").alias("id")
    )
    first_content = F.min(F.struct(F.isnull("id"), "id", "content"))["content"]
    template_counts = texts.groupBy("template", "constants").agg(
        F.count("*").alias("texts"), first_content.alias("first")
    )
    is_short = F.col("constants") <= rule.short_tokens
    threshold = F.when(is_short, rule.min_documents_if_short).otherwise(
        rule.min_documents
    )
    recurring = template_counts.filter(F.col("texts") >= threshold).select(
        "template", "first"
    )

    lines_to_drop = salted_join(lines, recurring, ["template"], "document")
    if rule.keep_first:
        lines_to_drop = lines_to_drop.filter(F.col("content") != F.col("first"))
    line_numbers = F.sort_array(F.collect_set("number")).alias("numbers")
    return lines_to_drop.groupBy("document", "content").agg(line_numbers)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at `line_numbers` from the text, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda number: F.get(lines, number)), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
