"""Suffix arrays by induced sorting, vectorised with numpy.

A suffix is S-type if it is smaller than the next one, else L-type. The
leftmost S-type suffixes of each run (LMS) are sorted first, by the order of the
substrings between them; all others follow by induction: in a scan of the
sorted suffixes, the one that starts a place earlier is the next of its letter.
The scan runs letter by letter, and takes all suffixes of a letter whose turn
has come at once. The substrings are sorted by recursion: each gets a name, and the
string of names is sorted the same way, place by place since it has many letters."""

from __future__ import annotations

import numpy as np

#: Letters compared at once for all pairs together, so that memory stays bounded.
COMPARED_LETTERS = 1 << 22


def suffix_types(data: np.ndarray) -> np.ndarray:
    """True for S-type suffixes. The end of the data counts as smaller than any letter."""
    change = np.flatnonzero(data[1:] != data[:-1])  # equal letters take the type of the next change
    rising = np.append(data[change] < data[change + 1], False)
    return rising[np.searchsorted(change, np.arange(len(data)))]


def _deal_out(places: np.ndarray, data: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
    """Append places to the lists of their letters, in order."""
    letters = data[places]
    places = places[np.argsort(letters, kind="stable")]
    counts = np.bincount(letters, minlength=1)
    ends = np.cumsum(counts)
    for letter in np.flatnonzero(counts):
        waiting[letter].append(places[ends[letter] - counts[letter]:ends[letter]])


def _scan(data: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], letters: range) -> list[np.ndarray]:
    """Sort the wanted suffixes by induction. ``seeds`` are sorted suffixes of the other
    type, which come after the wanted ones of their letter in the direction of the scan."""
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if letters.step > 0 and wanted[-1]:
        waiting[data[-1]].append(np.array([len(data) - 1]))  # nothing follows the last suffix
    found = []
    for letter in letters:
        turn, done = np.concatenate([*waiting[letter], np.zeros(0, np.int64)]), []
        waiting[letter] = []
        while len(turn):
            done.append(turn)
            before = turn[turn > 0] - 1
            before = before[wanted[before]]
            own = data[before] == letter
            _deal_out(before[~own], data, waiting)
            turn = before[own]
        found.append(np.concatenate([*done, np.zeros(0, np.int64)]))
        before = seeds[letter][seeds[letter] > 0] - 1
        _deal_out(before[wanted[before]], data, waiting)
    return found if letters.step > 0 else found[::-1]


def induce(data: np.ndarray, s_type: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    counts = np.bincount(data[lms], minlength=256)
    by_letter = np.split(lms[np.argsort(data[lms], kind="stable")], np.cumsum(counts)[:-1])
    large = _scan(data, ~s_type, by_letter, range(256))
    small = _scan(data, s_type, [places[::-1] for places in large], range(255, -1, -1))
    return np.concatenate([part for letter in range(256) for part in (large[letter], small[letter][::-1])])


def induce_by_place(data: np.ndarray, s_type: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The same for any number of different letters."""
    counts = np.bincount(data)
    ends = np.cumsum(counts)
    letters, small = data.tolist(), s_type.tolist()
    seeds = lms[np.argsort(data[lms], kind="stable")]
    seeds_to_come = np.searchsorted(data[seeds], data[seeds], side="right") - np.arange(len(seeds))
    slots = np.full(len(data), -1)
    slots[ends[data[seeds]] - seeds_to_come] = seeds
    order = slots.tolist()
    free = (ends - counts).tolist()
    order[free[letters[-1]]] = len(data) - 1  # nothing follows the last suffix
    free[letters[-1]] += 1
    for place in order:  # sees the suffixes that it adds further on
        if place > 0 and not small[place - 1]:
            letter = letters[place - 1]
            order[free[letter]] = place - 1
            free[letter] += 1
    free = ends.tolist()
    for at in range(len(order) - 1, -1, -1):
        place = order[at]
        if place > 0 and small[place - 1]:
            letter = letters[place - 1]
            free[letter] -= 1
            order[free[letter]] = place - 1
    return np.array(order)


def matching_letters(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many letters from ``left`` on equal those from ``right`` on, for many pairs of places."""
    lengths = np.zeros(len(left), np.int64)
    room = len(data) - np.maximum(left, right)
    open_pairs, width = np.flatnonzero(room > 0), 8
    while len(open_pairs):
        still_open = []
        for part in np.array_split(open_pairs, -(-len(open_pairs) * width // COMPARED_LETTERS)):
            steps = lengths[part, None] + np.arange(width)
            inside = steps < room[part, None]
            steps = np.minimum(steps, room[part, None] - 1)
            differ = (data[left[part, None] + steps] != data[right[part, None] + steps]) | ~inside
            ended = differ.any(axis=1)
            lengths[part] += np.where(ended, differ.argmax(axis=1), width)
            still_open.append(part[~ended])
        open_pairs, width = np.concatenate(still_open), min(2 * width, COMPARED_LETTERS)
    return lengths


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of an array of bytes, or of names from 0 on, in order."""
    if len(data) < 2:
        return np.arange(len(data))
    sort = induce if data.dtype == np.uint8 else induce_by_place
    s_type = suffix_types(data)
    lms = np.flatnonzero(s_type[1:] & ~s_type[:-1]) + 1
    if len(lms) < 2:
        return sort(data, s_type, lms)
    number = np.full(len(data), -1)
    number[lms] = np.arange(len(lms))
    in_order = number[sort(data, s_type, lms)]  # sorts the LMS suffixes by their substrings only
    in_order = in_order[in_order >= 0]
    sizes = np.diff(lms, append=len(data)) + 1
    before, after = in_order[:-1], in_order[1:]
    equal = sizes[before] == sizes[after]
    equal[equal] = matching_letters(data, lms[before[equal]], lms[after[equal]]) >= sizes[before[equal]]
    names = np.empty(len(lms), np.int64)
    names[in_order] = np.cumsum(np.append(0, ~equal))
    distinct = names[in_order[-1]] == len(lms) - 1
    return sort(data, s_type, lms[in_order if distinct else suffix_array(names)])


def common_prefixes(data: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The permuted array of common prefixes: for each place in the order of the text, how many
    letters its suffix shares with the one before it among the sorted suffixes (``before``; -1: none).

    Where both suffixes follow the same letter, the number is one less than that of the
    place before, so only the other places are compared."""
    places = np.arange(len(data))
    follows = (places > 0) & (before > 0)
    follows[follows] = data[places[follows] - 1] == data[before[follows] - 1]
    compared = np.flatnonzero(~follows & (before >= 0))
    lengths = np.zeros(len(data), np.int64)
    lengths[compared] = matching_letters(data, compared, before[compared])
    source = np.maximum.accumulate(np.where(follows, 0, places))
    return lengths[source] - (places - source)


def shared_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For every place, whether the ``length`` letters from there also start elsewhere."""
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    shared = common_prefixes(data, before) >= length
    shared[before[shared]] = True
    return shared
