"""Plain-Python statements of the operators' rules, for small tables."""

import re


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}


def near_groups(docs):
    """doc_id -> (set size, least doc_id reachable by links of similarity 3/4)."""
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 4 * shared >= 3 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def without_repeats(docs, least=20):
    """doc_id -> words left when each run of ``least`` words stays only where it stands first."""
    first, left = {}, {}
    for i, text in sorted(docs):
        found = words(text)
        gone = set()
        for at in range(len(found) - least + 1):
            doc, place = first.setdefault(tuple(w.lower() for w in found[at : at + least]), (i, at))
            if doc != i or at >= place + least:
                gone.update(range(at, at + least))
        left[i] = [w for at, w in enumerate(found) if at not in gone]
    return left


def exact_groups(docs):
    """doc_id -> (id that stays, group size)."""
    groups = {}
    for i, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}


def targets(sizes, cycle=(5, 2, 1), most=3):
    """source -> target size."""
    names = sorted(k for k in sizes if k is not None) + [k for k in sizes if k is None]
    weight = {k: cycle[i % len(cycle)] for i, k in enumerate(names)}
    target, rest = {}, set(names)
    while rest:
        left, total = sum(sizes.values()) - sum(target.values()), sum(weight[k] for k in rest)
        over = {k for k in rest if left * weight[k] / total > most * sizes[k]}
        target |= {k: most * sizes[k] for k in over} or {k: left * weight[k] / total for k in rest}
        rest = rest - over if over else set()
    return target
