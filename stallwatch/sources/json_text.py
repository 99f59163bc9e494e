"""Split a JSON body into documents and validate that the entire body is JSON.

Spark's JSON reader expects either one document per line or one per file, and silently ignores trailing
content. Crawls mix both formats with arrays and concatenated pretty-printed objects, and a truncated file
must not be partially loaded. The body is streamed, so only one document at a time has to fit in memory.
"""

import io
import json
import re
from collections.abc import Iterator
from typing import NamedTuple, NoReturn, TextIO

from stallwatch.sources import variant_limits

READ_CHARS = 2**20
# A parsed value or error this close to the end of the buffer may change once more input is read.
LOOKAHEAD_CHARS = 16

_WHITESPACE = re.compile(r"[ \t\r\n]*")


class Document(NamedTuple):
    """A JSON value's original text, plus a fallback (`stand_in`) if a variant cannot represent it losslessly."""

    text: str
    stand_in: str | None


def split_documents(body: str) -> list[str]:
    """Split a string with `read_documents` and return the text of each document."""
    return [document.text for document in read_documents(io.StringIO(body, newline=""))]


def read_documents(body: TextIO) -> Iterator[Document]:
    """Yield each JSON value in the body, expanding top-level arrays into their elements.

    Raises ValueError on encountering anything other than standard JSON values and whitespace.
    """
    reader = _BufferedJsonReader(body)
    while reader.peek():
        if not reader.skip("["):
            yield reader.take_value()
            continue
        if reader.peek() != "]":
            yield reader.take_value()
            while reader.skip(","):
                yield reader.take_value()
        if not reader.skip("]"):
            raise ValueError(f"Expecting ',' or ']' at character {reader.position}")


class _BufferedJsonReader:
    def __init__(self, body: TextIO):
        self._body = body
        self._text = ""
        self._at = 0
        self._dropped = 0
        self._watch = variant_limits.VariantLimitDetector()
        self._decoder = json.JSONDecoder(
            parse_constant=_reject_constant, **self._watch.hooks()
        )

    @property
    def position(self) -> int:
        return self._dropped + self._at

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def skip(self, mark: str) -> bool:
        matched = self.peek() == mark
        self._at += matched
        return matched

    def take_value(self) -> Document:
        self.peek()
        while True:
            try:
                end = self._decoder.raw_decode(self._text, self._at)[1]
            except json.JSONDecodeError as error:
                may_be_truncated = error.pos + LOOKAHEAD_CHARS > len(
                    self._text
                ) or error.msg.startswith("Unterminated")
                if not (may_be_truncated and self._read_more()):
                    raise ValueError(
                        f"{error.msg}: character {self._dropped + error.pos}"
                    ) from None
            else:
                if end + LOOKAHEAD_CHARS <= len(self._text) or not self._read_more():
                    text, self._at = self._text[self._at : end], end
                    return Document(text, self._watch.stand_in(text))

    def _read_more(self) -> bool:
        """Discard consumed text and at least double the remaining buffer to limit parse retries on large values."""
        chunk = self._body.read(max(READ_CHARS, len(self._text) - self._at))
        if chunk:
            self._text, self._dropped, self._at = (
                self._text[self._at :] + chunk,
                self.position,
                0,
            )
        return bool(chunk)


def _reject_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not a JSON value")
