"""Resolve an element's style from inline declarations and style sheet visibility rules.

A rule is unconditional if its selector uses only the element's own tag, classes and id. All other
rules depend on ancestors, state or media queries. They can show an element but never hide one, so
text is kept when its visibility is uncertain.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

HIDING_DECLARATIONS = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}
# Values that are treated as if the property had not been declared.
CSS_DEFAULTING_KEYWORDS = {"inherit", "revert", "unset"}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")
_COMPOUND_SELECTOR = re.compile(r"(?:[.#]?[\w-]++)*+")
_GENERATED_CONTENT = re.compile(r"::|:before|:after")


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence: the greater one overrides the lesser."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    order: int
    name: str
    value: str


class StyleSheet:
    """The CSS rules that control element visibility. Falsy if no rule hides anything."""

    def __init__(self, sources: Iterable[str] = ()) -> None:
        rules: dict[tuple[frozenset[str], str], _Declaration] = {}
        for selectors, declaration in _parse_visibility_rules(sources):
            key = selectors, declaration.name
            rules[key] = max(rules.get(key, declaration), declaration)
        self._hides = any(
            (rule.name, rule.value) in HIDING_DECLARATIONS for rule in rules.values()
        )
        # Index each rule by its least frequent simple selector, so lookups scan few non-matching rules.
        selector_counts = Counter(
            selector for selectors, _ in rules for selector in selectors
        )
        self._by_name = defaultdict(list)
        for (selectors, _), declaration in rules.items():
            self._by_name[min(selectors, key=selector_counts.get)].append(
                (selectors, declaration)
            )

    def __bool__(self) -> bool:
        return self._hides

    def style(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property declared for an element."""
        declarations = [
            _Declaration(is_important, True, (), order, name, value)
            for order, (name, value, is_important) in enumerate(
                _parse_declarations(attributes.get("style"))
            )
        ]
        # Skip <body>: pages only hide it temporarily, until a script has run.
        if self._hides and tag != "body":
            classes = (f".{name}" for name in attributes.get("class", "").split())
            element_selectors = {tag, f"#{attributes.get('id', '')}", *classes}
            for selector in element_selectors:
                declarations += [
                    rule
                    for selectors, rule in self._by_name.get(selector, ())
                    if selectors <= element_selectors
                ]
        cascaded_values = {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }
        return {
            name: value
            for name, value in cascaded_values.items()
            if value not in CSS_DEFAULTING_KEYWORDS
        }


def _parse_declarations(block: str | None) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(property, value, is_important)`` for each declaration in a block."""
    for declaration in block.lower().split(";") if block else ():
        name, _, value = declaration.partition(":")
        value, _, priority = value.partition("!")
        if value:
            yield name.strip(), value.strip(), priority.strip() == "important"


def _parse_rule_blocks(sources: Iterable[str]) -> Iterator[tuple[str, str, bool]]:
    """Yield each block's selectors, its declarations, and whether it is nested, e.g. in ``@media``."""
    for source in sources:
        tokens = re.split(r"([{}])", _COMMENT.sub("", source))
        selector_stack = []
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{":
                selector_stack.append(text.rpartition(";")[2])
            elif selector_stack:
                yield selector_stack.pop(), text, bool(selector_stack)


def _parse_visibility_rules(
    sources: Iterable[str],
) -> Iterator[tuple[frozenset[str], _Declaration]]:
    """Yield ``display`` and ``visibility`` declarations with the simple selectors an element must match."""
    for order, (selectors, block, is_nested) in enumerate(_parse_rule_blocks(sources)):
        declarations = {
            (name, is_important): value
            for name, value, is_important in _parse_declarations(block)
            if name in ("display", "visibility")
        }
        for selector in map(str.strip, selectors.split(",") if declarations else ()):
            subject = _COMPOUND_SELECTOR.match(re.split(r"[\s>+~]", selector)[-1])[0]
            if not subject or _GENERATED_CONTENT.search(selector):
                continue
            simple_selectors = frozenset(
                s if s[0] in ".#" else s.lower()
                for s in _SIMPLE_SELECTOR.findall(subject)
            )
            specificity = (
                selector.count("#"),
                selector.count("."),
                len(_SIMPLE_SELECTOR.findall(selector)),
            )
            is_unconditional = subject == selector and not is_nested
            for (name, is_important), value in declarations.items():
                if (name, value) not in HIDING_DECLARATIONS:
                    value = "revert" if name == "display" else value
                elif not is_unconditional:
                    continue
                yield simple_selectors, _Declaration(
                    is_important, False, specificity, order, name, value
                )
