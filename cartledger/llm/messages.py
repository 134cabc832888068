"""Parse a chat message into its tool calls, in dependency order, or its tool result.

An assistant calls tools with ``<tool_call>{"id": ..., "name": ..., "arguments": ...}</tool_call>``
blocks, where an argument ``{"$ref": id}`` references the result of another call. A ``tool`` message
responds with ``{"tool_call_id": ..., "content": ...}``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any, NamedTuple

from cartledger.llm.json_values import (
    canonical,
    get_child_values,
    parse_json_object,
    violations,
)

CALL_START = "<tool_call>"
CALL_END = "</tool_call>"


class Message(NamedTuple):
    """A message as canonical ``json``, with the ids of the calls it makes, references or answers.

    Ids are also encoded as canonical JSON. ``references`` lists calls made in other messages.
    """

    json: str
    calls: list[str]
    references: list[str]
    answers: str | None
    problems: list[str]


def parse_message(
    role: str | None, text: str, tool_schemas: Mapping[str, Mapping]
) -> Message:
    """Parse and validate a message. Malformed text stays in the content and is reported."""
    if role == "tool":
        result = parse_json_object(text) or {}
        if result.get("tool_call_id") is None:
            return Message(
                canonical({"role": role, "content": text}), [], [], None, ["bad_result"]
            )
        result_json = canonical({"content": None, **result, "role": role})
        return Message(result_json, [], [], canonical(result["tool_call_id"]), [])

    content, calls, errors = (
        _extract_calls(text) if role == "assistant" else (text, [], [])
    )
    calls, n_blocked = _sort_calls_topologically(calls)
    call_ids = [canonical(call["id"]) for call in calls]
    errors += (f"cycle {call_id}" for call_id in call_ids[len(call_ids) - n_blocked :])
    for call_id, call in zip(call_ids, calls):
        if call["name"] not in tool_schemas:
            errors.append(f"unknown_tool {call_id}")
            continue
        schema_violations = violations(
            call["arguments"], {"type": "object", **tool_schemas[call["name"]]}
        )
        errors += (
            f"bad_arguments {call_id} {violation}" for violation in schema_violations
        )
    external_refs = {
        ref for call in calls for ref in _references(call["arguments"])
    } - set(call_ids)
    message = {"role": role, "content": content} | (
        {"tool_calls": calls} if calls else {}
    )
    return Message(canonical(message), call_ids, sorted(external_refs), None, errors)


def _extract_calls(text: str) -> tuple[str, list[dict], list[str]]:
    leading_text, *blocks = text.split(CALL_START)
    content_parts = [leading_text]
    calls = []
    errors = []
    for block in blocks:
        body, end_tag, trailing_text = block.partition(CALL_END)
        call = parse_json_object(body) or {}
        if (
            not end_tag
            or call.get("id") is None
            or not isinstance(call.get("name"), str)
        ):
            content_parts.append(CALL_START + block)
            errors.append("bad_call")
            continue
        arguments = call.get("arguments", {})
        # Some logs store the arguments as a JSON-encoded string.
        if (
            isinstance(arguments, str)
            and (decoded := parse_json_object(arguments)) is not None
        ):
            arguments = decoded
        calls.append({"id": call["id"], "name": call["name"], "arguments": arguments})
        content_parts.append(trailing_text)
    return "".join(content_parts).strip() if calls else text, calls, errors


def _sort_calls_topologically(calls: list[dict]) -> tuple[list[dict], int]:
    """Return the calls in dependency order and the number blocked by a cycle.

    Ties keep their input order, and blocked calls come last.
    """
    index_by_id = {canonical(call["id"]): index for index, call in enumerate(calls)}
    sorter = TopologicalSorter()
    for index, call in enumerate(calls):
        sorter.add(
            index,
            *(
                index_by_id[ref]
                for ref in _references(call["arguments"])
                if ref in index_by_id
            ),
        )
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    blocked = sorted(set(range(len(calls))) - set(order))
    return [calls[index] for index in order + blocked], len(blocked)


def _references(value: Any) -> Iterator[str]:
    if isinstance(value, dict) and "$ref" in value:
        yield canonical(value["$ref"])
    for child in get_child_values(value):
        yield from _references(child)
