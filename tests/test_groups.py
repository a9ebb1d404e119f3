"""Groups that grow month by month end as the groups of all records at once."""

import datetime as dt

from goldmeld.plans.groups import GrowingGroups
from goldmeld.sources.store import TableStore


def _expected(months):
    """Masters by hand: each month's groups over everything so far, from scratch."""
    seen, pairs, held, issued, retired = [], [], {}, {}, {}
    for day, (records, new_pairs) in months.items():
        seen, pairs = seen + records, pairs + new_pairs
        group = {i: {i} for i in seen}
        for a, b in pairs:
            both = group[a] | group[b]
            for i in both:
                group[i] = both
        now = {}
        for members in sorted({tuple(sorted(g)) for g in group.values()}):
            masters = sorted({held[i] for i in members if i in held})
            if not masters:
                masters = [len(issued) + 1]
                issued[masters[0]] = day
            for gone in masters[1:]:
                retired[gone] = (day, masters[0])
            now |= dict.fromkeys(members, masters[0])
        held = now
    rows = []
    for master, day in issued.items():
        current = master
        while current in retired:
            current = retired[current][1]
        gone = retired.get(master, (None,))[0]
        rows.append((master, day, gone, current, sorted(i for i, m in held.items() if m == master)))
    return sorted(rows)


def test_groups_fuse_and_old_ids_resolve(spark, tmp_path):
    months = {
        dt.date(2024, 1, 1): ([1, 2, 3, 4, 50], [(1, 4)]),
        # 10 joins a group, 12 fuses two, 11 and 13 make a new one, 5 stays alone.
        dt.date(2024, 2, 1): ([5, 10, 11, 12, 13], [(4, 10), (2, 12), (12, 3), (13, 11)]),
        # 20 fuses the result of a fusion with a lower master, and with a new group.
        dt.date(2024, 3, 1): ([20, 21], [(20, 3), (1, 20), (20, 11)]),
        dt.date(2024, 4, 1): ([30], []),
    }
    store = TableStore(spark, str(tmp_path / "tables"))
    for day, (records, pairs) in months.items():
        GrowingGroups(store).grow(
            spark.createDataFrame([(i,) for i in records], "id long"),
            spark.createDataFrame(pairs, "a long, b long"),
            day,
        )
    got = sorted(tuple(r) for r in GrowingGroups(store).masters().collect())
    assert got == _expected(months)
