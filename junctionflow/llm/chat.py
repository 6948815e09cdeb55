"""Format tool-use conversations as canonical JSON, with every call followed by its result.

Calls and results are embedded in the message text as tagged JSON objects:

    assistant: <tool_call>{"id": "c2", "name": "f", "arguments": {"x": {"$ref": "c1"}}}</tool_call>
    tool:      <tool_result>{"id": "c2", "content": ...}</tool_result>

`{"$ref": id}` refers to the result of another call. Results are hash-joined to their calls, so
they may arrive in any order and any number of turns later. Calls within a message are sorted
topologically by their references, and a reference outside the message must point to an earlier
turn. No step collects a whole conversation, so conversations can be of any length. Messages are
shuffled once, by output part, and are combined with the join results there.
"""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from junctionflow.distributed.joins import salted_join
from junctionflow.llm import json_values
from junctionflow.llm.runtime import Batches, chunk_batches, map_batches, stored

_TAGS_BY_ROLE = {"assistant": "tool_call", "tool": "tool_result"}
# A block ends at the first closing tag outside a JSON string, or at the end of the text.
_BLOCK_PATTERNS = {
    role: re.compile(
        rf'<{tag}>((?:"(?:[^"\\\n]|\\.)*+"|(?!</{tag}>).)*+)(?:</{tag}>)?', re.DOTALL
    )
    for role, tag in _TAGS_BY_ROLE.items()
}
_STRING_LIST_TYPE = pa.list_(pa.string())
_BLOCK_TYPE = pa.struct(
    {"id": pa.string(), "body": pa.string(), "needs": _STRING_LIST_TYPE}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {
        "prose": pa.string(),
        "blocks": pa.list_(_BLOCK_TYPE),
        "problems": _STRING_LIST_TYPE,
    }
)


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    turns_per_part: int = 512,
    id_column: str = "conv_id",
) -> DataFrame:
    """Convert rows of conversation id, `turn`, `role` and `text` to `{"messages": [...]}`.

    `tools` maps each tool name to the JSON Schema of its arguments. Returns the id, `part`,
    `json`, `n_messages`, `n_calls` and `problems`, with one row per `turns_per_part` turn
    numbers. `problems` lists, by turn: malformed blocks (which stay in the text), unknown tools,
    schema violations, circular or unresolved references, duplicate ids, and results that are
    missing, precede their call or match no call. Invalid calls are kept, and unmatched results
    stay in place. For a duplicate id, the first call is paired with the first result.

    Null text is treated as empty, and a null role stays null. Identical rows are deduplicated;
    other rows that share a turn are ordered by role and text. A row with a null id or turn cannot
    be grouped, so it is returned on its own with a null `part`. Other columns are ignored.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    parsed_df = stored(_parse_messages(messages, tools, id_column))
    entry = F.struct("turn", "role", "prose", "message", "blocks", "problems").alias(
        "entry"
    )
    combined_df = parsed_df.select("thread", entry).unionByName(
        _link_calls_and_results(parsed_df), allowMissingColumns=True
    )

    turn = F.coalesce("entry.turn", "link.turn")
    part = F.when(F.isnull("thread.alone"), F.floor(turn / turns_per_part)).alias(
        "part"
    )
    # Use collect_set so that rows are deduplicated before the shuffle.
    parts = combined_df.groupBy("thread", part).agg(
        F.sort_array(F.collect_set("entry")).alias("messages"),
        F.collect_set("link").alias("links"),
    )
    parts = parts.select("thread.id", "part", "messages", "links")
    id_type = parts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, part long, json string, n_messages long, n_calls long, "
    rendered_df = map_batches(parts, _render_batches, schema + "problems array<string>")
    return rendered_df.where("n_messages > 0").withColumnRenamed("id", id_column)


def topological_sort(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Sort calls by the ids in `needs` using Kahn's algorithm, breaking ties by input order.

    Also returns the calls that are part of a cycle or depend on one.
    """
    index_by_id = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    pending_deps = [
        {index_by_id[ref_id] for ref_id in call["needs"] if ref_id in index_by_id}
        for call in calls
    ]
    dependants: list[list[int]] = [[] for _ in calls]
    for i, deps in enumerate(pending_deps):
        for dep in deps:
            dependants[dep].append(i)
    ready = [i for i, deps in enumerate(pending_deps) if not deps]
    sorted_calls = []
    while ready:
        sorted_calls.append(calls[current := heapq.heappop(ready)])
        for i in dependants[current]:
            pending_deps[i].remove(current)
            if not pending_deps[i]:
                heapq.heappush(ready, i)
    return sorted_calls, [call for call, deps in zip(calls, pending_deps) if deps]


def _parse_messages(
    messages: DataFrame, tools: Mapping[str, Mapping], id_column: str
) -> DataFrame:
    """Parse each message into `prose`, call or result `blocks`, and validation `problems`.

    The grouping key `thread` holds the conversation `id`, plus a row hash in `alone` if the id or
    turn is null. The `message` hash identifies a message within a thread; duplicates share it.
    """
    normalized_df = messages.select(
        F.col(id_column).alias("id"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    )
    row_hash = F.xxhash64("id", "turn", "role", "text")
    orphan_key = F.when(F.isnull("id") | F.isnull("turn"), row_hash).alias("alone")
    keyed_df = normalized_df.withColumns(
        {"thread": F.struct("id", orphan_key), "message": row_hash}
    ).drop("id")
    schema = StructType(keyed_df.drop("text").schema.fields).add(
        "parsed", from_arrow_type(_PARSED_MESSAGE_TYPE)
    )
    parsed_df = map_batches(keyed_df, partial(_parse_batches, tools=tools), schema)
    return parsed_df.select("*", "parsed.*").drop("parsed")


def _link_calls_and_results(parsed_df: DataFrame) -> DataFrame:
    """Join calls to their results and references, returning rows of `thread` and `link`.

    A link holds the block's `turn`, `message` and index in that message (`place`), plus a status
    (`finding`). `detail` is the result for "answered" and the referenced id for "unresolved".
    """
    blocks = parsed_df.select(
        "thread",
        "message",
        "turn",
        "role",
        F.posexplode("blocks").alias("place", "block"),
    ).withColumn("call", F.col("block.id"))
    join_keys = ["thread", "call"]
    position_columns = ["turn", "message", "place"]

    def get_first_blocks(role: str, alias: str, *extra_columns: str) -> DataFrame:
        earliest = F.min(F.struct(*position_columns, *extra_columns)).alias(alias)
        return blocks.where(F.col("role") == role).groupBy(*join_keys).agg(earliest)

    def build_link(
        prefix: str, finding: str, detail_column: str | None = None
    ) -> Column:
        return F.struct(
            *[F.col(prefix + name).alias(name) for name in position_columns],
            F.lit(finding).alias("finding"),
            (F.col(detail_column) if detail_column else F.lit("")).alias("detail"),
        )

    calls = get_first_blocks("assistant", "asked")
    results = get_first_blocks("tool", "answer", "block.body")
    # Use the calls as the build side of the hash join: unlike the results, they are small.
    joined_df = calls.hint("shuffle_hash").join(results, join_keys, "left")
    findings = F.array(
        F.when(F.isnull("answer"), build_link("asked.", "unanswered")),
        F.when(F.isnotnull("answer"), build_link("asked.", "answered", "answer.body")),
        F.when(F.isnotnull("answer"), build_link("answer.", "moved")),
        F.when(
            F.col("answer.turn") < F.col("asked.turn"), build_link("asked.", "early")
        ),
    )
    links = joined_df.select(
        "thread", F.explode(F.array_compact(findings)).alias("link")
    )

    references = blocks.withColumn("call", F.explode("block.needs")).drop(
        "role", "block"
    )
    references = salted_join(references, calls, join_keys, "message", "left")
    unresolved_df = references.where("asked IS NULL OR asked.turn >= turn")
    return links.union(
        unresolved_df.select("thread", build_link("", "unresolved", "call"))
    )


def _parse_batches(batches: Batches, tools: Mapping[str, Mapping]) -> Batches:
    for batch in chunk_batches(batches, "text"):
        roles = batch["role"].to_pylist()
        texts = batch["text"].to_pylist()
        parsed = pa.array(
            map(partial(_parse_message, tools=tools), roles, texts),
            _PARSED_MESSAGE_TYPE,
        )
        yield batch.drop_columns("text").append_column("parsed", parsed)


def _parse_message(role: str | None, text: str, tools: Mapping[str, Mapping]) -> dict:
    blocks, problems = [], []

    def extract_block(match: re.Match) -> str:
        try:
            body = _parse_block(match[1], is_call=role == "assistant")
        except ValueError:
            problems.append(f"unreadable {_TAGS_BY_ROLE[role]}")
            return match[0]
        ref_ids = sorted(set(_iter_references(body.get("arguments"))))
        blocks.append({"id": body["id"], "body": json.dumps(body), "needs": ref_ids})
        if role == "assistant":
            problems.extend(
                f"{body['id']}: {error}" for error in _iter_call_errors(body, tools)
            )
        return ""

    prose = (
        _BLOCK_PATTERNS[role].sub(extract_block, text)
        if role in _BLOCK_PATTERNS
        else text
    )
    sorted_blocks, cyclic_blocks = topological_sort(blocks)
    problems.extend(f"{call['id']}: circular reference" for call in cyclic_blocks)
    local_ids = {block["id"] for block in blocks}
    for block in blocks:
        block["needs"] = [
            ref_id for ref_id in block["needs"] if ref_id not in local_ids
        ]
    prose = prose.strip() if blocks else prose
    return {
        "prose": prose,
        "blocks": sorted_blocks + cyclic_blocks,
        "problems": problems,
    }


def _parse_block(text: str, is_call: bool) -> dict:
    match json_values.parse(text):
        case {"id": str(call_id), "name": str(tool_name)} as call if is_call:
            arguments = call.get("arguments", {})
            # Some logs store the arguments as a JSON-encoded string.
            if isinstance(arguments, str):
                arguments = json_values.parse(arguments)
            return {"id": call_id, "name": tool_name, "arguments": arguments}
        case {"id": str(call_id), "content": content} if not is_call:
            return {"id": call_id, "content": content}
    raise ValueError("a field is missing")


def _iter_references(arguments: object) -> Iterator[str]:
    return (
        value["$ref"]
        for _, value in json_values.walk(arguments)
        if _is_reference(value)
    )


def _is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def _iter_call_errors(call: dict, tools: Mapping[str, Mapping]) -> Iterator[str]:
    if call["name"] not in tools:
        yield "unknown tool"
    else:
        yield from json_values.iter_violations(
            call["arguments"], tools[call["name"]], _is_reference
        )


def _render_batches(batches: Batches) -> Batches:
    types = pa.string(), pa.int64(), pa.int64(), _STRING_LIST_TYPE
    for batch in filter(len, batches):
        parts = zip(batch["messages"], batch["links"])
        rendered = zip(
            *[_render_part(rows.as_py(), links.as_py()) for rows, links in parts]
        )
        columns = [batch["id"], batch["part"], *map(pa.array, rendered, types)]
        yield pa.record_batch(
            columns, ["id", "part", "json", "n_messages", "n_calls", "problems"]
        )


def _render_part(
    rows: list[dict], links: list[dict]
) -> tuple[str, int, int, list[str]]:
    findings_by_block: dict[tuple[int, int], dict[str, list[str]]] = defaultdict(dict)
    for link in links:
        findings_by_block[link["message"], link["place"]].setdefault(
            link["finding"], []
        ).append(link["detail"])
    messages, problems = [], []
    for row in rows:
        findings = [
            findings_by_block[row["message"], i] for i in range(len(row["blocks"]))
        ]
        bodies = [json.loads(block["body"]) for block in row["blocks"]]
        render = (
            _render_assistant_with_results
            if row["role"] == "assistant"
            else _render_other_message
        )
        messages.extend(render(row, bodies, findings, row["problems"]))
        problems.extend(f"turn {row['turn']}: {problem}" for problem in row["problems"])
    num_calls = sum(len(message.get("tool_calls", [])) for message in messages)
    return (
        json_values.canonical({"messages": messages}),
        len(messages),
        num_calls,
        problems,
    )


def _render_assistant_with_results(
    row: dict, calls: list, findings: list, problems: list
) -> Iterator[dict]:
    """Yield an assistant message, followed by the result of each of its calls."""
    yield {"role": "assistant", "content": row["prose"]} | (
        {"tool_calls": calls} if calls else {}
    )
    for call, call_findings in zip(calls, findings):
        errors = [
            f"unresolved reference to {ref_id}"
            for ref_id in sorted(call_findings.get("unresolved", []))
        ]
        if "answered" in call_findings:
            yield _build_result_message(json.loads(call_findings["answered"][0]))
            errors += ["result before its call"] * ("early" in call_findings)
        else:
            errors.append(
                "no result" if "unanswered" in call_findings else "repeated id"
            )
        problems.extend(f"{call['id']}: {error}" for error in errors)


def _render_other_message(
    row: dict, results: list, findings: list, problems: list
) -> Iterator[dict]:
    """Yield a non-assistant message, omitting results that were moved to follow their calls."""
    if row["prose"] or not results:
        yield {"role": row["role"], "content": row["prose"]}
    for result, result_findings in zip(results, findings):
        if "moved" not in result_findings:
            problems.append(f"{result['id']}: result without a call")
            yield _build_result_message(result)


def _build_result_message(result: dict) -> dict:
    return {"role": "tool", "tool_call_id": result["id"], "content": result["content"]}
