"""Find minimum-cost edits that make conversation turns alternate, using banded Wagner-Fischer alignment.

A conversation's role initials must match `(s?(ua)+)?`. An audit is an edit script with one letter per operation:
Delete, Insert, Keep or Rerole. Cost ties are broken by choosing the lexicographically smallest audit.

Long conversations are aligned in segments. A segment depends on earlier segments only through their final role,
so each is aligned for every pair of preceding and final roles, and the lowest-cost chain is then selected.
A segment's audit never ends in an insertion, so no audit is a prefix of another, and comparing audits segment
by segment is equivalent to comparing their concatenations.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Single-character codes for the first fault found in a turn.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
# Number of turns needed to complete a conversation, keyed by its last role ("" if it has no turns).
CLOSING_TURNS_REQUIRED = {"": 0, "s": 2, "u": 1, "a": 0}
INFINITE_COST = 1 << 60


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free, but retaining a truncated turn adds `truncated`."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)[:3]) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated turn at least 0"
            )


class Alignment(NamedTuple):
    """A segment's optimal edits for a given preceding role (`follows`) and final role (`leaves`)."""

    follows: str
    leaves: str
    cost: int
    audit: str


class _BandedCostTable:
    """Costs of aligning each suffix of a turn sequence with the alternating targets that end in `last`.

    The table is filled backwards because targets of all lengths share a suffix, so one table covers every length.
    Each column is a diagonal: the target length minus the suffix length. Diagonals whose insertions or
    deletions alone would exceed `upper_bound` are pruned (Ukkonen 1985).
    """

    def __init__(
        self,
        roles: str,
        penalties: Sequence[int],
        last: str,
        upper_bound: int,
        costs: EditCosts,
    ):
        self._roles = roles
        self._costs = costs
        self._letters = "au" if last == "u" else "ua"
        self._surplus = np.arange(
            -min(upper_bound // costs.delete, len(roles)),
            upper_bound // costs.insert + 1,
        )
        self.table = np.full((len(roles) + 1, len(self._surplus) + 1), INFINITE_COST)
        self.table[-1, -self._surplus[0]] = 0
        insert_costs = costs.insert * self._surplus
        letters = np.array(list(self._letters))
        for turn in reversed(range(len(roles))):
            next_row = self.table[turn + 1]
            match_costs = penalties[turn] + costs.rerole * (
                letters[self._lengths(turn) % 2] != roles[turn]
            )
            consume_costs = np.minimum(
                next_row[1:] + costs.delete, next_row[:-1] + match_costs
            )
            self.table[turn, :-1] = (
                np.minimum.accumulate(consume_costs - insert_costs) + insert_costs
            )

    def _lengths(self, turn: int) -> np.ndarray:
        return self._surplus + (len(self._roles) - turn)

    def cheapest_lengths(self, turn: int, first: str) -> list[int]:
        """Return the columns of the lowest-cost targets that start with `first`, for the suffix at `turn`."""
        lengths = self._lengths(turn)
        row = self.table[turn, :-1]
        feasible = (
            (lengths > 0)
            & (lengths % 2 == self._letters.index(first))
            & (row < INFINITE_COST)
        )
        return np.flatnonzero(
            feasible & (row == row[feasible].min(initial=INFINITE_COST))
        ).tolist()

    def backtrace(self, turn: int, column: int) -> str:
        """Return the lexicographically smallest audit that achieves the given cell's cost."""
        edits, table = [], self.table
        while turn < len(self._roles):
            if table[turn, column] == table[turn + 1, column + 1] + self._costs.delete:
                edit, turn, column = "D", turn + 1, column + 1
            elif table[turn, column] == table[turn, column - 1] + self._costs.insert:
                edit, column = "I", column - 1
            else:
                target_role = self._letters[
                    (self._surplus[column] + len(self._roles) - turn) % 2
                ]
                edit = "K" if self._roles[turn] == target_role else "R"
                turn = turn + 1
            edits.append(edit)
        return "".join(edits)


def align_segment(
    initials: str, faults: str, opens: bool, costs: EditCosts
) -> list[Alignment]:
    """Return a segment's best alignment per preceding and final role. If `opens` is set, no role precedes it."""
    usable_indices = [
        index for index, fault in enumerate(faults) if fault in (SOUND, TRUNCATED)
    ]
    roles = "".join(initials[index] for index in usable_indices)
    penalties = [
        costs.truncated * (faults[index] == TRUNCATED) for index in usable_indices
    ]
    upper_bound = sum(penalties) + _greedy_cost(roles, costs)
    bands = {
        last: _BandedCostTable(roles, penalties, last, upper_bound, costs)
        for last in "ua"
    }

    # Edits never create a system turn, so a target that has one must start at a system turn in the input.
    prefixes = [
        Alignment(role, role, 0, "")
        for role in ([""] if opens else CLOSING_TURNS_REQUIRED)
    ]
    for turn in (turn for turn, role in enumerate(roles) if role == "s"):
        prefixes.append(
            Alignment("", "s", costs.delete * turn + penalties[turn], "D" * turn + "K")
        )

    best: dict[tuple[str, str], tuple[int, str]] = defaultdict(
        lambda: (INFINITE_COST, "")
    )
    for prev_role, prefix_role, prefix_cost, prefix in prefixes:
        turn, remaining = len(prefix), len(roles) - len(prefix)
        best[prev_role, prefix_role] = min(
            best[prev_role, prefix_role],
            (prefix_cost + costs.delete * remaining, prefix + "D" * remaining),
        )
        for last, band in bands.items():
            for column in band.cheapest_lengths(
                turn, "a" if prefix_role == "u" else "u"
            ):
                cost = prefix_cost + int(band.table[turn, column])
                if cost <= best[prev_role, last][0]:
                    best[prev_role, last] = min(
                        best[prev_role, last],
                        (cost, prefix + band.backtrace(turn, column)),
                    )

    deletion_cost = costs.delete * (len(faults) - len(usable_indices))
    return [
        Alignment(
            *role_pair, cost + deletion_cost, _merge_required_deletions(audit, faults)
        )
        for role_pair, (cost, audit) in best.items()
    ]


def _greedy_cost(roles: str, costs: EditCosts) -> int:
    """Return an upper bound on the alignment cost for any preceding and final role, using no deletions."""
    normalized = "".join(role if role in "ua" else "u" for role in roles)
    n_reroled = sum(role not in "ua" for role in roles)
    n_repeats = sum(prev == curr for prev, curr in pairwise(normalized))
    return costs.rerole * (n_reroled + 1) + costs.insert * (n_repeats + 2)


def _merge_required_deletions(audit: str, faults: str) -> str:
    """Merge deletions of unusable turns into the usable turns' audit. Deletions sort before adjacent insertions."""
    leading, *following = (
        "D" * len(run) for run in re.split(f"[{SOUND}{TRUNCATED}]", faults)
    )
    return leading + "".join(
        edits + deletions
        for edits, deletions in zip(re.findall("I*[DKR]", audit), following)
    )


def find_min_cost_alignment(
    segments: Sequence[Iterable[Alignment]], costs: EditCosts
) -> tuple[int, list[str]]:
    """Return a conversation's minimum cost and per-segment audits. The last audit includes the closing insertions."""
    suffix_tables = [
        {
            role: (costs.insert * n_required, "I" * n_required, "")
            for role, n_required in CLOSING_TURNS_REQUIRED.items()
        }
    ]
    for alignments in reversed(segments):
        best = {}
        for prev_role, final_role, cost, audit in alignments:
            candidate = (cost + suffix_tables[-1][final_role][0], audit, final_role)
            best[prev_role] = min(candidate, best.get(prev_role, candidate))
        suffix_tables.append(best)

    audits, role = [], ""
    for best in reversed(suffix_tables):
        _, audit, role = best[role]
        audits.append(audit)
    return suffix_tables[-1][""][0], [*audits[:-2], "".join(audits[-2:])]
