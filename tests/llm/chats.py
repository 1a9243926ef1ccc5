"""Pure-Python reference for conversation repair, using dynamic programming over grammar states instead of alignment."""

from __future__ import annotations

from itertools import pairwise

from cohortwatch.llm.turn_alignment import EditCosts

WHITESPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}


def detect_turn_errors(turns: list[tuple[str, str]]) -> str:
    """Return the first matching error code per (role, text): b (blank), d (duplicate), t (truncated) or - (none)."""
    seen, errors = set(), ""
    for role, text in turns:
        last_char = text.strip(WHITESPACE)[-1:]
        errors += (
            "b"
            if not last_char
            else "d" if (role, text) in seen else "-" if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    return errors


def min_cost_edits(
    role_codes: list[str], errors: str, costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    """Return the minimum (cost, edit script), tracking the best path to each ending role after every turn."""

    def next_role(last_role: str) -> str:
        return "a" if last_role == "u" else "u"

    def relax(paths: dict, last_role: str, cost: int, script: str) -> None:
        paths[last_role] = min(paths.get(last_role, (cost, script)), (cost, script))

    def with_insertions(paths: dict) -> dict:
        for _ in range(2):
            for last_role, (cost, script) in list(paths.items()):
                relax(paths, next_role(last_role), cost + costs.insert, script + "I")
        return paths

    paths = with_insertions({"": (0, "")})
    for role_code, error in zip(role_codes, errors):
        next_paths = {}
        for last_role, (cost, script) in paths.items():
            relax(next_paths, last_role, cost + costs.delete, script + "D")
            if error in "t-":
                cost += costs.truncated * (error == "t")
                relax(
                    next_paths, next_role(last_role), cost + costs.rerole, script + "R"
                )
                if role_code == next_role(last_role) or (role_code, last_role) == (
                    "s",
                    "",
                ):
                    relax(next_paths, role_code, cost, script + "K")
        paths = with_insertions(next_paths)
    return min(paths[""], paths["a"])


def reference_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, list[tuple]]:
    """Repair (turn, role, text) rows and return the report metrics and a (role, text, edit) per repaired turn."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    role_codes = [role[:1] for role, _ in turns]
    errors = detect_turn_errors(turns)
    cost, script = min_cost_edits(role_codes, errors, costs)
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(role_codes)
    )

    repaired, turn_iter = [], iter(turns)
    for edit in script:
        role, text = (None, "") if edit == "I" else next(turn_iter)
        if edit != "D":
            expected_role = "a" if repaired and repaired[-1][0].startswith("u") else "u"
            repaired.append((role if edit == "K" else ROLES[expected_role], text, edit))
    return (
        n_missing_turns,
        *map(errors.count, "bdt"),
        n_invalid_transitions,
        cost,
        script,
    ), repaired
