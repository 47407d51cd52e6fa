"""Render blank review checklists and parse completed ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from takebook.functions.text import concat_text, strip

CHECKS_SECTION = "Acceptance checks"
NOTES_SECTION = "Failure notes"
NEXT_STEP_SECTION = "Next step"

# Contents of the blank checklist template.
CHECKS = (
    "Identity holds from the first frame to the last",
    "Eyes and expressions look alive",
    "Mouth holds together",
    "No pasted-on look",
    "Convincing when viewed on a phone",
)
NOTE_TOPICS = (
    "Mouth issue",
    "Identity drift",
    "Angle issue",
    "Source image issue",
    "Source video issue",
)
NEXT_STEPS = (
    "Keep image and take",
    "Try a shorter clip",
    "Try manual timing",
    "Try a better portrait",
)
SERVICE_NOT_CALLED = "- The service was not called in this run."

ACCEPTED = "accepted"
REJECTED = "rejected"
UNREVIEWED = "unreviewed"

# The patterns start with a literal prefix so the regex engine can skip ahead instead of trying every position.
_INLINE_WHITESPACE = " \t\r"
_INDENT_PATTERN = f"[{_INLINE_WHITESPACE}]*+"
_HEADING_PATTERN = r"\n## "
_CHECKED_PATTERN = r"\n- \[[xX]\]([^\n]*)"
_UNCHECKED_PATTERN = r"\n- \[ \]([^\n]*)"
_FILLED_NOTE_PATTERN = rf"\n- ([^:\n]*+):{_INDENT_PATTERN}[^\n]"


def inputs_text(inputs: Mapping[str, Column]) -> Column:
    """Render one Markdown list item per labelled input."""
    return concat_ws(
        "\n",
        *(concat_text(f"- {label}: `", value, "`") for label, value in inputs.items()),
    )


def service_text(task_id: Column, output_url: Column) -> Column:
    """Render the task id and output URL, or a note that the service was not called."""
    return coalesce(
        concat_text("- Task id: `", task_id, "`\n- Output URL: ", output_url),
        lit(SERVICE_NOT_CALLED),
    )


def render_blank_checklist(inputs: Column, service: Column) -> Column:
    """Render the full Markdown checklist from the results of `inputs_text` and `service_text`."""
    blank_sections = {
        CHECKS_SECTION: [f"- [ ] {check}" for check in CHECKS],
        NOTES_SECTION: [f"- {topic}:" for topic in NOTE_TOPICS],
        NEXT_STEP_SECTION: [f"- [ ] {step}" for step in NEXT_STEPS],
    }
    template = "".join(
        f"\n\n## {title}\n" + "\n".join(lines)
        for title, lines in blank_sections.items()
    )
    return concat_text(
        "# Review Checklist\n\n## Inputs\n",
        inputs,
        "\n\n## Service\n",
        service,
        template + "\n",
    )


def lstrip_lines(text: Column) -> Column:
    """Prepend a newline to `text` and strip the leading whitespace from each line."""
    lines = concat_text("\n", text)
    has_indent = greatest(*(lines.contains(f"\n{char}") for char in _INLINE_WHITESPACE))
    return when(
        has_indent, regexp_replace(lines, f"\n{_INDENT_PATTERN}", "\n")
    ).otherwise(lines)


def extract_section(lines: Column, title: str) -> Column:
    """Extract the lines under every heading named `title`. Expects the output of `lstrip_lines`."""
    body_line_pattern = rf"(?!{_HEADING_PATTERN}{_INDENT_PATTERN}[^\n])\n[^\n]*+"
    pattern = rf"{_HEADING_PATTERN}{title}{_INDENT_PATTERN}((?:{body_line_pattern})++)"
    return array_join(regexp_extract_all(lines, lit(pattern)), "")


def extract_checked_items(lines: Column) -> Column:
    """Extract the untrimmed text of each checked item in a section."""
    return regexp_extract_all(lines, lit(_CHECKED_PATTERN))


def extract_unchecked_items(lines: Column) -> Column:
    """Extract the untrimmed text of each unchecked item in a section."""
    return regexp_extract_all(lines, lit(_UNCHECKED_PATTERN))


def noted_topics(lines: Column) -> Column:
    """Extract the untrimmed topics in a section that have a non-blank note after the colon."""
    return regexp_extract_all(lines, lit(_FILLED_NOTE_PATTERN))


def extract_first_checked_item(lines: Column) -> Column:
    """Return the trimmed text of the first checked item in a section, or null if there is none."""
    return strip(get(extract_checked_items(lines), 0))


def verdict(
    checks_total: Column, checks_passed: Column, note_count: Column, next_step: Column
) -> Column:
    """Classify a checklist as unreviewed if left blank, accepted if every check passed, and rejected otherwise."""
    is_blank = (checks_passed == 0) & (note_count == 0) & next_step.isNull()
    all_passed = (checks_total > 0) & (checks_total == checks_passed)
    return (
        when(is_blank, UNREVIEWED)
        .when(all_passed, ACCEPTED)
        .when(checks_total.isNotNull(), REJECTED)
    )
