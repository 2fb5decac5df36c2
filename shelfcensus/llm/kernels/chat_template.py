"""Chat template for rendering a conversation as text and parsing it back."""

import re
from collections.abc import Iterable

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name goes between the first two markers.
FALLBACK_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")

_CONTROL_TOKENS = [
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
]
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")
# Matches the first character of a control token, allowing any number of backslashes after that character.
_ESCAPE_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})" for token in _CONTROL_TOKENS
)
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    r"""Escape each control token with a backslash: ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``."""
    return re.sub(f"({_ESCAPE_PATTERN})", r"\1\\", text)


def unescape(text: str) -> str:
    """Unescape control tokens; the exact inverse of ``escape``."""
    return re.sub(rf"({_ESCAPE_PATTERN})\\", r"\1", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, text) turns, returning the transcript and the code point spans of the assistant's messages."""
    parts = [BOS_TOKEN]
    spans = []
    offset = len(BOS_TOKEN)
    for role, text in turns:
        opening, closing = ROLE_MARKERS.get(role) or (
            escape(role).join(FALLBACK_MARKERS[:2]),
            FALLBACK_MARKERS[2],
        )
        body = escape(text)
        if role == "assistant":
            spans.append((offset + len(opening), offset + len(opening) + len(body)))
        parts += [opening, body, closing]
        offset += len(opening) + len(body) + len(closing)
    return "".join(parts), spans


def parse(transcript: str) -> list[tuple[str, str]]:
    """Parse a transcript produced by ``render`` back into (role, text) turns."""
    parts = _CONTROL_TOKEN_PATTERN.split(transcript)
    turns, custom_role = [], ""
    for marker, content in zip(parts[1::2], map(unescape, parts[2::2])):
        if marker == FALLBACK_MARKERS[0]:
            custom_role = content
        elif marker == FALLBACK_MARKERS[1] or marker in _ROLE_BY_OPENING_MARKER:
            turns.append((_ROLE_BY_OPENING_MARKER.get(marker, custom_role), content))
    return turns
