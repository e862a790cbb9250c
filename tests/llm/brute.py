"""Plain versions of operators, as slow and as simple as can be."""

import heapq
import re

FOLLOWS = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}


def runs(words):
    """(start, period, length) of all runs, by comparing every word with all later ones."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def cheapest_edits(codes):
    """Cost and edits of turns given by initials (capital: truncated, x: must go), tried in order of cost and text."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, place, last = heapq.heappop(queue)
        if place == len(codes) and last in ("", "a"):
            return cost, edits
        if (place, last) in done:
            continue
        done.add((place, last))
        steps = [(5, "I", role, 0) for role in "ua"]
        if place < len(codes):
            code = codes[place]
            steps.append((2, "D", None, 1))
            if code != "x":
                extra = 5 if code.isupper() else 0
                steps += [(extra, "K", code.lower(), 1), *((extra + 1, "R", role, 1) for role in "ua")]
        for price, edit, role, used in steps:
            if role is None or last in FOLLOWS.get(role, {}):
                heapq.heappush(queue, (cost + price, edits + edit, place + used, last if role is None else role))


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(d) for d in re.findall("[0-9]", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def personal_data(text):
    """(kind, start, end) of the base kinds, by one pattern each."""
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if passes(kind, m[0])]
