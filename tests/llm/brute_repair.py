"""The cheapest repair of one conversation, found by trying all edits turn by turn."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

#: Roles that may come next after each role of a sound conversation.
NEXT = {None: "su", "s": "u", "u": "a", "a": "u"}


def repair(turns: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, sha256) of (turn, role, text) rows without null roles and texts."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, role: str | None, inserted: int) -> tuple[int, str, tuple]:
        """Cost, audit and lines of the cheapest way on from turn i after `role`."""
        options = []
        if i == len(turns):
            if role in (None, "a"):
                options.append((0, "", ()))
        else:
            cost, audit, lines = best(i + 1, role, 0)
            options.append((cost + 2, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                own, text = turns[i][1:]
                for edit, new in (("K", own), ("R", "user"), ("R", "assistant")):
                    if new[:1] and new[0] in NEXT[role]:
                        cost, audit, lines = best(i + 1, new[0], 0)
                        options.append((cost + extra + (edit == "R"), edit + audit, (f"{new}:{text}", *lines)))
        if inserted < 3:
            for new in ("user", "assistant"):
                if new[0] in NEXT[role]:
                    cost, audit, lines = best(i, new[0], inserted + 1)
                    options.append((cost + 5, "I" + audit, (f"{new}:", *lines)))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, None, 0)
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
