"""Extract elements, attributes and text from HTML using Spark regex functions.

Preprocess each page with ``tidy_markup`` first. It normalizes tags to the form a browser serializes, so a pattern can
find the matching end tag at any depth. On typical pages, the pattern skips balanced inner tags. On deeply nested or
malformed pages, tags that nest within tags of the same name are annotated with their depth.
A matched element is the substring from just after its tag name up to its end tag, such as
`` id="7"><b>Tea</b>``, and can itself be searched.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.common import first_capture, let, nesting_depths
from shelfwatch.functions.entities import decode_entities

# HTML void elements have no content and no end tag.
VOID_TAGS = (
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
)

# Patterns match balanced tags up to this depth. Deeper pages give the same results but need depth annotations first.
_MAX_UNNUMBERED_DEPTH = 32

_NON_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|s(cript|tyle)[\s>].*?(?:</s\1\s*>|\z))"
_NORMALIZED_TAG = r"""(?:!|/?[a-z][a-z0-9-]*(?: [a-z][\w:-]*="[^"<>]*")*+>)"""
_TAG = r"""</?[a-zA-Z](?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+>"""
_ATTRIBUTE = r"""(?<=[\s"'])([^\s"'/=<>]+)(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)["']?)?"""
_NON_VOID_TAG_NAME = f"(?!(?:{'|'.join(VOID_TAGS)})[ >])[a-z][a-z0-9-]*+"
_OTHER_CLASS = r'(?>[^ \t\n\x0b\f\r"]*)\s'


@dataclass(frozen=True)
class ElementSelector:
    """Selects elements by tag, required classes and, optionally, one exact attribute value."""

    tag: str
    classes: str = ""
    having: tuple[str, str] | None = None

    def pattern(self, nested: bool) -> str:
        """Build a regex capturing the depth annotation and the element. With ``nested``, also search inside matches."""
        class_patterns = [
            rf'{re.escape(class_name)}[\s"]' for class_name in self.classes.split()
        ]
        required_attributes = [
            ("class", f"(?:(?!{regex}){_OTHER_CLASS})*+{regex}")
            for regex in class_patterns
        ]
        if self.having:
            required_attributes.append(
                (self.having[0], f'{re.escape(self.having[1])}"')
            )
        lookaheads = (
            "".join(
                f"(?= )(?={_attribute_prefix_pattern(name)}{value})"
                for name, value in required_attributes
            )
            or "(?=[ >])"
        )
        up_to_end_tag = _balanced_tags_pattern(self.tag) + _text_and_tags_pattern(
            rf"(?!/{self.tag}\1>)"
        )
        element = "([^>]*>)" if self.tag in VOID_TAGS else f"({up_to_end_tag})"
        return f"<{self.tag}(/-?[0-9]++|){lookaheads}" + (
            f"(?={element})" if nested else element
        )


def _text_and_tags_pattern(allowed_tag: str) -> str:
    """Build a non-backtracking regex that matches up to the first ``<`` not followed by ``allowed_tag``.

    Only the groups are possessive: Java matches ``[^<]*`` in one loop, but ``[^<]*+`` takes several calls per character.
    """
    return f"(?>[^<]*(?:<{allowed_tag}[^<]*)*+)"


def _balanced_tags_pattern(tag_names: str, depth: int = _MAX_UNNUMBERED_DEPTH) -> str:
    """Build a regex that matches while ``tag_names`` tags are balanced, unannotated and at most ``depth`` deep."""
    other_tag = f"(?!/?(?:{tag_names})[ />])"
    if depth == 0:
        return _text_and_tags_pattern(other_tag)
    # Capture groups slow down every search, and a single tag name needs no backreference to match its end tag.
    start_name, end_name = (
        (tag_names, tag_names)
        if tag_names.isalnum()
        else (f"(?<name{depth}>{tag_names})", rf"\k<name{depth}>")
    )
    return _text_and_tags_pattern(
        f"(?:{other_tag}|{start_name}[ >]{_balanced_tags_pattern(tag_names, depth - 1)}</{end_name}>)"
    )


def _attribute_prefix_pattern(name: str) -> str:
    return f'(?:(?! {name}=) [^ =>]+(?:="[^"]*")?)*+ {name}="'


def tidy_markup(
    html: Column, wanted: Iterable[ElementSelector] | None = None
) -> Column:
    """The page as ``find_all`` needs it: ``browser_form``, and if need be with depths: ``<p/0><p/1></p/1></p/0>``.

    Only a page whose tags don't pair up, or lie deeper than a pattern follows, pays for having them numbered.
    Naming all kinds of elements that will be ``wanted`` saves looking at other tags.
    """
    tag_names = (
        _NON_VOID_TAG_NAME
        if wanted is None
        else "|".join(sorted({element.tag for element in wanted} - set(VOID_TAGS)))
    )
    other_tags = _text_and_tags_pattern(r"(?!/?\1[ >])")
    nested_tag = rf"<({tag_names})(?=[ >]{other_tags}<\1)"

    def annotate_if_needed(page: Column) -> Column:
        annotated = F.aggregate(
            F.array_distinct(F.regexp_extract_all(page, F.lit(nested_tag))),
            page,
            _annotate_tag_depths,
        )
        return F.when(
            page.rlike(rf"\A{_balanced_tags_pattern(tag_names)}\z"), page
        ).otherwise(annotated)

    return let(normalize_html(html), annotate_if_needed)


def _annotate_tag_depths(page: Column, tag: Column) -> Column:
    def join_with_depths(segments: Column) -> Column:
        depths = nesting_depths(
            F.slice(segments, 1, F.size(segments) - 1),
            lambda prefix: prefix.endswith("<"),
        )
        annotated = F.zip_with(
            segments,
            depths.cast("array<string>"),
            lambda prefix, depth: F.concat(prefix, tag, F.lit("/"), depth),
        )
        return F.concat_ws("", annotated, F.element_at(segments, -1))

    return let(
        F.split(page, F.format_string("%1$s(?<=<%1$s|</%1$s)(?=[ >])", tag)),
        join_with_depths,
    )


def normalize_html(html: Column) -> Column:
    """Strip comments, scripts and styles, and normalize every tag to the form a browser serializes.

    Normalized tags have lowercase names and double-quoted values without angle brackets. Only pages that contain
    a non-normalized tag incur the cost of a rewrite.
    """

    def normalize_tags(stripped: Column) -> Column:
        tokens = F.regexp_extract_all(html, F.lit(f"{_NON_CONTENT}|{_TAG}|<|[^<]+"), 0)
        rewritten = F.transform(
            tokens,
            lambda token: F.when(token.rlike(rf"\A{_NON_CONTENT}"), "")
            .when(token.rlike(rf"\A{_TAG}"), _normalize_tag(token))
            .otherwise(token),
        )
        needs_rewrite = stripped.rlike(rf"\A{_text_and_tags_pattern(_NORMALIZED_TAG)}<")
        return F.when(needs_rewrite, F.array_join(rewritten, "")).otherwise(stripped)

    return let(F.regexp_replace(html, _NON_CONTENT, ""), normalize_tags)


def _normalize_tag(tag: Column) -> Column:
    def normalize_attribute(attribute: Column) -> Column:
        name, value = (
            F.regexp_extract(F.concat(F.lit(" "), attribute), _ATTRIBUTE, group)
            for group in (1, 2)
        )
        for character, entity in (('"', "&quot;"), ("<", "&lt;"), (">", "&gt;")):
            value = F.regexp_replace(value, character, entity)
        return F.format_string(' %s="%s"', F.lower(name), value)

    attributes = F.transform(
        F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 0), normalize_attribute
    )
    return F.concat(
        F.lower(F.regexp_extract(tag, r"</?[^\s/>]+", 0)),
        F.array_join(attributes, ""),
        F.lit(">"),
    )


def find_all(
    markup: Column | str, *selectors: ElementSelector, outermost: bool = False
) -> Column:
    """Return all elements matching a chain of descendant selectors, in document order."""
    outer, *inner = selectors
    matches = F.regexp_extract_all(
        markup, F.lit(outer.pattern(nested=not (inner or outermost))), 2
    )
    if not inner:
        return matches
    return F.flatten(
        F.transform(
            matches, lambda element: find_all(element, *inner, outermost=outermost)
        )
    )


def find_first(markup: Column | str, *selectors: ElementSelector) -> Column:
    """Return the first element matched by ``find_all``, or null."""
    if len(selectors) > 1:
        return F.get(find_all(markup, *selectors, outermost=True), 0)
    # Stop at the first match. A match always includes the rest of the start tag, so an empty string means no match.
    return let(
        F.regexp_extract(markup, selectors[0].pattern(nested=False), 2),
        lambda match: F.when(match != "", match),
    )


def get_attribute(element: Column | str, name: str) -> Column:
    """Return the decoded value of an attribute on the element itself, or null if it is missing."""
    return decode_entities(
        first_capture(element, rf'\A{_attribute_prefix_pattern(name)}([^"]*)'),
        in_attribute=True,
    )


def text(element: Column | str) -> Column:
    """Return the element's decoded, untrimmed text with inner tags removed."""
    return decode_entities(F.regexp_replace(element, r"(?:\A|</?[a-z])[^>]*>?", ""))


def trimmed_text(element: Column | str) -> Column:
    """Return ``text`` trimmed of whitespace and control characters. Non-breaking spaces are preserved."""
    return F.regexp_extract(text(element), r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)
