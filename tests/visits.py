"""Visits published from the delivery logs, computed anew at every quarter hour."""

import datetime as dt
from collections import defaultdict

QUARTER, IDLE = dt.timedelta(minutes=15), dt.timedelta(minutes=30)


def sessions(rows):
    """Visits of one user's rows (time, log, action) as start -> (end, feed rows, views, likes, messages)."""
    found = {}
    for time, log, action in sorted(rows, key=lambda r: r[0]):
        start = max(found, default=None)
        if start is None or time - found[start][0] > IDLE:
            start, found[time] = time, [time, 0, 0, 0, 0]
        visit = found[start]
        visit[0] = time
        visit[1] += log == "feed"
        visit[2] += log == "feed" and action == "view"
        visit[3] += log == "feed" and action == "like"
        visit[4] += log == "messages"
    return {start: tuple(visit) for start, visit in found.items()}


def changes(rows):
    """(check, change, user, start, end, counts) from rows (arrived_at, user, time, log, action)."""
    by_user = defaultdict(list)
    for arrived, user, *row in rows:
        by_user[user].append((arrived, *row))
    log = []
    for user, known in by_user.items():
        begin = min(r[0] for r in known)
        check, published = begin.replace(minute=0, second=0, microsecond=0), {}
        last = max(max(r[0], r[1]) for r in known) + 4 * QUARTER
        while check <= last:
            over = {s: v for s, v in sessions([r[1:] for r in known if r[0] < check]).items() if check - v[0] > IDLE}
            for start in sorted(over.keys() | published.keys()):
                old, new = published.get(start), over.get(start)
                if old != new:
                    log.append((check, "add" if not old else "remove" if not new else "change", user, start, *(new or old)))
            published, check = over, check + QUARTER
    return sorted(log)
