"""Chat template markers, and the escaping that prevents message content from being parsed as a marker."""

import re
from dataclasses import dataclass
from itertools import product

ESCAPE = "\\"

_ESCAPED = re.compile(re.escape(ESCAPE) + "(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of a turn: ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    The markers and the ``reserved`` strings are *control strings*. In a role or text, they are escaped with a backslash
    after their first character, and literal backslashes are doubled. A tokenizer therefore sees only the control
    strings emitted by the template, and removing the escape characters restores the original.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("control strings must differ from each other")
        for control in self.controls:
            if len(control) < 2 or not control.isascii() or ESCAPE in control:
                raise ValueError(
                    f"{control!r} must be two or more ASCII characters other than a backslash"
                )
        # Reject overlaps, which could let the end of a text and the next marker combine into a control string.
        for left, right in product(self.controls, repeat=2):
            if (left != right and right in left) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(f"the control strings {left!r} and {right!r} overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` pairs. Raises ``ValueError`` on malformed input."""
        *turns, remainder = formatted.split(self.turn_end)
        if remainder or not all(turn.startswith(self.turn_start) for turn in turns):
            raise ValueError("the text does not consist of whole turns")
        fields = (
            turn.removeprefix(self.turn_start).split(self.text_start) for turn in turns
        )
        return [(unescape(role), unescape(text)) for role, text in fields]


def unescape(escaped: str) -> str:
    """Remove the escape characters from a role or text."""
    return _ESCAPED.sub(r"\1", escaped)
