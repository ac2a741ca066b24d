"""Loss masks where a template rewrites what it showed before. All turns are made up for the tests."""

from __future__ import annotations

import re

from geolens.llm import chat


def latest_reasoning_only(turns):
    """Earlier assistant turns lose their reasoning once another turn follows."""
    last = len(turns) - 1
    shown = [t if k == last or r != "assistant" else re.sub(r"<think>.*?</think>", "", t) for k, (r, t) in enumerate(turns)]
    return "".join(f"[{r}]{t}" for (r, _), t in zip(turns, shown))


def masked(template, turns):
    """The output and the texts under its mask, put together from the pieces."""
    formatter, shown, mask = chat.Formatter(template), "", []
    for role, text in turns:
        _, start, piece, _, loss = formatter.add(role, text)
        mask = [(a, min(b, start)) for a, b in mask if a < start]
        mask += [(start + s["start"], start + s["end"]) for s in loss]
        shown = shown[:start] + piece
    return shown, "".join(shown[a:b] for a, b in mask)


def test_rewritten_assistant_texts_stay_under_the_mask():
    turns = [("user", "hi"), ("assistant", "<think>hm</think>one"), ("user", "and?"), ("assistant", "<think>so</think>two"),
             ("assistant", "\ue000three"), ("user", "bye")]
    shown, learned = masked(latest_reasoning_only, turns)
    assert shown == latest_reasoning_only(turns)
    assert learned == "onetwo\ue000three"


def test_a_text_that_is_kept_in_part_or_dropped():
    def window(turns):
        return "".join(f"[{r}]{t}" for r, t in turns[-2:])

    turns = [("assistant", "same start, old end"), ("assistant", "same start, new end"), ("user", "x"), ("user", "y")]
    for n, expected in ((2, "same start, old endsame start, new end"), (3, "same start, new end"), (4, "")):
        shown, learned = masked(window, turns[:n])
        assert shown == window(turns[:n]) and learned == expected
