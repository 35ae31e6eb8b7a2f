"""Templates and column expressions for prompts and conversation contexts."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The chatbot's prompt template, the templates that append a retrieved passage or a completed
# exchange to the context, and the command that ends a session.
PROMPT_TEMPLATE = (
    "\nWith the conversation context: {context}\nPlease answer {question}\n\n"
)
PASSAGE_TEMPLATE = "\n AI: {chunk}"
EXCHANGE_TEMPLATE = "\n User: {question} \n AI: {answer}"
EXIT_COMMAND = "bye"


def check_template(template: str, *allowed_names: str) -> None:
    """Raise ValueError unless every placeholder is a plain ``{name}`` in ``allowed_names``."""
    for _, name, spec, conversion in Formatter().parse(template):
        if name is not None and (name not in allowed_names or spec or conversion):
            raise ValueError(
                f"the template may only hold the plain placeholders {allowed_names}"
            )


def fill(template: str, **values: Column) -> Column:
    """Render a ``str.format`` template from columns. Braces inside values are not expanded."""
    check_template(template, *values)
    parts = [F.lit("")]
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name])
    return F.concat(*parts)


def exchange(question: Column, answer: Column) -> Column:
    """Format a question and its answer for the context. A null answer is treated as empty."""
    return fill(
        EXCHANGE_TEMPLATE, question=question, answer=F.coalesce(answer, F.lit(""))
    )


def is_stop(question: Column) -> Column:
    """Check whether the entire question matches the exit command, ignoring case."""
    # lower() would load the Unicode case tables, which takes seconds in every new JVM.
    return question.rlike(rf"(?i)\A{EXIT_COMMAND}\z")
