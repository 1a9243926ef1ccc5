"""Resolve the CSS cascade of a page's embedded style sheets for the properties that affect text extraction.

A selector is a chain of compound selectors. Each element tracks which of them it and its ancestors have matched, so
matching never traverses up the tree. Rules that cannot be evaluated are marked `DOUBTFUL`: they never hide content,
and anything they might show stays visible.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count

# Three-valued logic for whether a rule applies: min() acts as AND, and max() as OR.
NO, DOUBTFUL, YES = range(3)
VIEWPORT_PIXELS = {"width": 1280, "height": 800}
PIXELS_PER_UNIT = {"": 1, "px": 1, "em": 16, "rem": 16}
HIDDEN_STYLE_VALUES = {"display": {"none"}, "visibility": {"hidden", "collapse"}}
# Pseudo-classes that are inactive on page load, and pseudo-elements that don't select the element's text as a whole.
UNMATCHABLE_PSEUDO_SELECTORS = set(
    "active after before first-letter first-line focus focus-within hover target visited".split()
)

COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
STATEMENT = re.compile(r"""((?:[^{};"']++|"[^"\n]*+"|'[^'\n]*+'|["'])*+)([{};]|\Z)""")
DECLARATION = re.compile(
    r"\s*(display|visibility|white-space|text-align)\s*:\s*([\w-]+)[^!]*(!\s*important)?"
)
NAME = r"(?:[\w-]|\\.)++"
SELECTOR_PART = re.compile(
    rf"(?P<joint>\s*+[>+~,]\s*+|\s++)|(?P<sign>::?|[.#]|)(?P<name>{NAME}|\*)(?:\((?P<argument>[^()]*+)\))?"
    rf"""|\[\s*(?P<attribute>{NAME})\s*(?:(?P<operator>[~|^$*]?=)\s*(?P<value>"[^"]*"|'[^']*'|{NAME})\s*)?\]"""
    r"|\[[^\]]*+\]?|\((?:[^()]++|\([^()]*+\))*+\)?|.",
    re.DOTALL,
)
ATTRIBUTE_OPERATORS = {
    None: lambda actual, expected: True,
    "=": str.__eq__,
    "~=": lambda actual, expected: expected in actual.split(),
    "|=": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^=": str.startswith,
    "$=": str.endswith,
    "*=": str.__contains__,
}

Test = Callable[[str, dict[str, str]], bool]


@dataclass(eq=False)
class _CompoundSelector:
    """A compound selector, linked to the `previous` one by a combinator (`joint`)."""

    previous: _CompoundSelector | None = None
    joint: str = ""
    specificity: tuple[int, int, int] = (0, 0, 0)
    applies: int = YES
    key: str = "*"
    tests: list[Test] = field(default_factory=list)
    declarations: list[tuple] = field(default_factory=list)

    def fits(self, tag: str, attributes: dict[str, str]) -> bool:
        return all(predicate(tag, attributes) for predicate in self.tests)


@dataclass
class SelectorMatchState:
    """Partial matches on an element, its ancestors and its children that its next child can extend, by combinator."""

    by_joint: dict[str, frozenset] = field(
        default_factory=lambda: defaultdict(frozenset)
    )


class Cascade:
    """Resolves element styles from style sheets given as `(css, media)` pairs."""

    def __init__(self, sheets: Iterable[tuple[str, str]]):
        self._steps: dict[str, list[_CompoundSelector]] = defaultdict(list)
        self._positions = count()
        for css, media in sheets:
            self._add_sheet(COMMENT.sub("", css), _evaluate_media_queries(media))

    def style(
        self, tag: str, attributes: dict[str, str], parent_state: SelectorMatchState
    ) -> tuple[dict[str, str], SelectorMatchState]:
        """Return the style of the parent's next child and the match state to use for that child's children."""
        matched, element_state = (
            self._match(tag, attributes, parent_state)
            if self._steps
            else ((), parent_state)
        )
        declarations = [
            declaration for selector in matched for declaration in selector.declarations
        ]
        if "style" in attributes:
            inline_matches = filter(
                None, map(DECLARATION.match, attributes["style"].lower().split(";"))
            )
            declarations += [
                ((bool(match[3]), 2, position), match[1], match[2], YES)
                for position, match in enumerate(inline_matches)
            ]

        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        style = {"display": "none"} if is_hidden else {}
        style.update(
            (name, value)
            for _, name, value, applies in sorted(declarations)
            if applies == YES
        )
        for _, name, value, applies in declarations:
            if applies == DOUBTFUL and style.get(name) in HIDDEN_STYLE_VALUES.get(
                name, ()
            ):
                style[name] = value
        return style, element_state

    def _match(
        self, tag: str, attributes: dict[str, str], parent_state: SelectorMatchState
    ) -> tuple[list[_CompoundSelector], SelectorMatchState]:
        class_keys = (
            f".{name}" for name in dict.fromkeys(attributes.get("class", "").split())
        )
        prior_matches, element_state = parent_state.by_joint, SelectorMatchState()
        matched = [
            selector
            for key in ("*", tag, f"#{attributes.get('id', '')}", *class_keys)
            for selector in self._steps.get(key, ())
            if selector.previous is None
            or selector.previous in prior_matches[selector.joint]
            if selector.fits(tag, attributes)
        ]
        partial_matches = frozenset(
            selector for selector in matched if not selector.declarations
        )
        element_state.by_joint |= {
            ">": partial_matches,
            "": (
                prior_matches[""]
                if partial_matches <= prior_matches[""]
                else prior_matches[""] | partial_matches
            ),
        }
        prior_matches |= {
            "+": partial_matches,
            "~": (
                prior_matches["~"]
                if partial_matches <= prior_matches["~"]
                else prior_matches["~"] | partial_matches
            ),
        }
        return matched, element_state

    def _add_sheet(self, css: str, applies: int) -> None:
        # Each open block holds whether it applies, whether it is outside every @layer, its selectors and declarations.
        block_stack = [(applies, True, "", [])]
        for text, delimiter in STATEMENT.findall(css):
            applies, unlayered, selectors, declarations = block_stack[-1]
            if delimiter == "{":
                at_rule, condition = re.match(
                    r"\s*(@[\w-]*|)(.*)", text.lower(), re.DOTALL
                ).groups()
                known_rules = {
                    "": DOUBTFUL if selectors else YES,
                    "@media": _evaluate_media_queries(condition),
                    "@layer": YES,
                }
                block_applies = known_rules.get(
                    at_rule,
                    (
                        DOUBTFUL
                        if at_rule in ("@supports", "@container", "@scope")
                        else NO
                    ),
                )
                unlayered &= at_rule != "@layer"
                block_stack.append(
                    (
                        min(applies, block_applies),
                        unlayered,
                        selectors if at_rule else text,
                        [],
                    )
                )
                continue
            if match := DECLARATION.match(text.lower()):
                declarations.append(
                    (bool(match[3]), next(self._positions), match[1], match[2])
                )
            if delimiter == "}" and len(block_stack) > 1:
                self._add_rule(*block_stack.pop())
        for unclosed_block in block_stack:
            self._add_rule(*unclosed_block)

    def _add_rule(
        self, applies: int, unlayered: bool, selectors: str, declarations: list[tuple]
    ) -> None:
        for rightmost in (
            _parse_selectors(selectors)
            if applies and selectors and declarations
            else ()
        ):
            rightmost.declarations = [
                (
                    (
                        important,
                        important != unlayered,
                        rightmost.specificity,
                        position,
                    ),
                    name,
                    value,
                    min(applies, rightmost.applies),
                )
                for important, position, name, value in declarations
            ]
            selector = rightmost if rightmost.applies else None
            while selector:
                self._steps[selector.key].append(selector)
                selector = selector.previous


def _parse_selectors(text: str) -> Iterator[_CompoundSelector]:
    """Parse a selector list and yield the rightmost compound selector of each entry."""
    selector = _CompoundSelector()
    for token in SELECTOR_PART.finditer(text.strip()):
        if token["joint"] is None:
            _add_simple_selector(selector, token)
        elif "," in token["joint"]:
            yield selector
            selector = _CompoundSelector()
        else:
            selector = _CompoundSelector(
                selector, token["joint"].strip(), selector.specificity, selector.applies
            )
    if text.strip(", \t\n") == text.strip() != "":
        yield selector


def _add_simple_selector(selector: _CompoundSelector, token: re.Match) -> None:
    """Add a simple selector to a compound selector."""
    prefix = token["sign"]
    name = re.sub(r"\\(.)", r"\1", token["name"] or "")
    specificity = (0, 1, 0)
    if token["attribute"]:
        selector.tests.append(
            _make_attribute_test(
                token["attribute"].lower(),
                token["operator"],
                (token["value"] or "").strip("\"'"),
            )
        )
    elif prefix in (".", "#"):
        selector.key, specificity = prefix + name, (
            (1, 0, 0) if prefix == "#" else specificity
        )
        selector.tests.append(
            _make_attribute_test("id", "=", name)
            if prefix == "#"
            else _make_attribute_test("class", "~=", name)
        )
    elif prefix == "":
        selector.key, specificity = name.lower(), (0, 0, name != "*")
        selector.tests.append(lambda tag, attributes: name.lower() in (tag, "*"))
    elif prefix == "::" or name.lower() in UNMATCHABLE_PSEUDO_SELECTORS:
        selector.applies = NO
    elif name in ("root", "checked", "disabled"):
        selector.tests.append(
            lambda tag, attributes: (
                tag == "html" if name == "root" else name in attributes
            )
        )
    else:
        negated_selectors = (
            list(_parse_selectors(token["argument"] or "")) if name == "not" else []
        )
        if negated_selectors and all(
            negated.applies == YES and not negated.previous
            for negated in negated_selectors
        ):
            specificity = max(negated.specificity for negated in negated_selectors)
            selector.tests.append(
                lambda tag, attributes: not any(
                    negated.fits(tag, attributes) for negated in negated_selectors
                )
            )
        else:
            selector.applies = min(selector.applies, DOUBTFUL)
    selector.specificity = tuple(map(sum, zip(selector.specificity, specificity)))


def _make_attribute_test(attribute: str, operator: str | None, expected: str) -> Test:
    return lambda tag, attributes: attribute in attributes and ATTRIBUTE_OPERATORS[
        operator
    ](attributes[attribute], expected)


def _evaluate_media_queries(queries: str) -> int:
    """Return `YES`, `NO` or `DOUBTFUL` for whether any of the media queries matches a desktop screen."""

    def evaluate_term(term: str) -> int:
        size_match = re.fullmatch(
            r"\(\s*(min|max)-(width|height)\s*:\s*([0-9]+(?:\.[0-9]+)?)(px|r?em|)\s*\)",
            term,
        )
        if size_match:
            delta_pixels = (
                VIEWPORT_PIXELS[size_match[2]]
                - float(size_match[3]) * PIXELS_PER_UNIT[size_match[4]]
            )
            return (
                YES
                if (delta_pixels >= 0 if size_match[1] == "min" else delta_pixels <= 0)
                else NO
            )
        return (
            YES if term in ("", "all", "screen") else NO if term.isalpha() else DOUBTFUL
        )

    def evaluate_query(query: str) -> int:
        applies = min(
            map(
                evaluate_term,
                query.removeprefix("only ").removeprefix("not ").split(" and "),
            )
        )
        return YES - applies if query.startswith("not ") else applies

    return max(
        evaluate_query(" ".join(query.split())) for query in queries.lower().split(",")
    )
