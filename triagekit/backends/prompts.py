"""Prompt templates. ``{context}`` marks where a menu is placed."""

from collections.abc import Sequence
from typing import NamedTuple

SUMMARY_PROMPT = (
    "You read a support chat between a customer and an agent of a cafe chain. "
    "Write a short summary with these labelled sections, each on its own line:\n"
    "Customer sentiment: one word (positive, neutral or negative).\n"
    "Cause of issue: what caused the contact, in one sentence.\n"
    "Primary Issue: the main problem the customer wants solved.\n"
    "Overall Summary: two sentences on what happened and how it ended.\n"
    "Use only facts stated in the chat."
)

SUMMARY_PROMPT_V3 = (
    "Summarize the support chat below for a classifier. Use these sections:\n"
    "Sentiment: one word.\nConcern: what the customer asks for.\n"
    "Problem: the underlying fault.\nResolution: what the agent did.\n"
    "Keep product and outlet names; leave out names and phone numbers."
)

CLASSIFIER_PROMPT = (
    "You sort customer support conversations into categories. Read the summary, "
    "look first at the cause of the issue and then at the primary issue, and pick "
    "the single best category from this numbered list:\n\n{context}"
    "Reply with the category name only, in upper case, without the number."
)

SCORED_CLASSIFIER_PROMPT = (
    "You sort customer support conversations into categories. Pick the single best "
    "category for the summary from this numbered list:\n\n{context}"
    'Reply with a JSON object only: {"category": "<NAME IN UPPER CASE>", '
    '"confidence": <integer from 1 to 100>}.'
)


class PromptPair(NamedTuple):
    """A summary prompt and the classifier prompt that reads its sections."""

    summary: str
    classifier: str


def _classifier_for(sections: str) -> str:
    return (
        "You sort customer support conversations into categories. Read the summary, "
        f"look first at {sections}, and pick the single best category from this numbered list:\n\n{{context}}"
        "Reply with the category name only, in upper case, without the number."
    )


DEFAULT_PROMPTS = PromptPair(SUMMARY_PROMPT, CLASSIFIER_PROMPT)

# Prompts by the version that stored summaries carry.
PROMPT_VERSIONS = {
    "sum-v3": PromptPair(SUMMARY_PROMPT_V3, _classifier_for("the identified problem and then at the primary concern")),
    "sum-v4": PromptPair(
        "Summarize the support chat below for a classifier. Use these sections:\n"
        "Problem: the fault behind the contact, with the product or service it concerns.\n"
        "Contributing factors: what made it worse, or none.\n"
        "Concern: what the customer asks for.\n"
        "Do not name a category yourself.",
        _classifier_for("the problem and then at the contributing factors")),
    "sum-v5": PromptPair(
        "Summarize the support chat below for a classifier. Use these sections:\n"
        "Problem: the first fault the customer reports, in the customer's own words.\n"
        "Relevant department: who has to act on it.\n"
        "Concern: what the customer asks for.\n"
        "If the chat holds several faults, keep the one that caused the contact.",
        _classifier_for("the problem and then at the relevant department")),
}

# Summary formats to compare on the same tickets, each with the classifier prompt that reads it.
COMPARED_PROMPTS = {
    "sum-v1": DEFAULT_PROMPTS,
    "sum-v2": PromptPair(
        "Summarize the support chat below for a classifier. Use these sections:\n"
        "Primary Concern: what the customer asks for.\n"
        "Identified Problem: the fault behind the contact.\n"
        "Use only facts stated in the chat.",
        _classifier_for("the identified problem and then at the primary concern")),
    "sum-v3": PROMPT_VERSIONS["sum-v3"],
}


def sections_prompt(headings: Sequence[str], lists: Sequence[str] = ()) -> str:
    """A summary prompt that asks for the given sections, those in ``lists`` as items."""
    lines = "".join(f"{h}:{' one item per line, each after a hyphen' if h in lists else ''}\n" for h in headings)
    return ("Summarize the support chat below for the team that handles it. Write these sections, each begun by its "
            f"heading and a colon:\n{lines}Use only facts stated in the chat and leave out sections it says nothing about.")


# Recurring causes in the summaries of one class, read in parts.
CAUSES_PROMPT = (
    "You read summaries of support chats that all belong to one category. Report which root causes recur, the most "
    "frequent first, and how often you saw each. Use only facts stated in the summaries."
)
MERGE_CAUSES_PROMPT = (
    "You read reports on the root causes of support chats of one category, each on a different part of the chats. Merge "
    "them into one report: add up what they count, name the most frequent cause first and leave out single cases."
)

# A better description for a label that is confused with others. {context} holds the descriptions so far.
CONFUSED_PROMPT = (
    "A classifier sorts support chats by label descriptions and confuses this label with others:\n\n{context}\n\n"
    "Read the summaries of chats it got wrong and note what tells the label apart from the others, and what misleads."
)
MERGE_CONFUSED_PROMPT = (
    "A classifier sorts support chats by label descriptions and confuses this label with others:\n\n{context}\n\n"
    "Merge these notes on different chats it got wrong into one list of what tells the label apart, and what misleads."
)
DESCRIBE_PROMPT = (
    "A classifier sorts support chats by label descriptions and confuses this label with others:\n\n{context}\n\n"
    "The notes say why. Write a new description of the label in one or two sentences, without naming the other labels."
)

# Which of two labels fits a chat. {context} lists both and NEITHER.
NEITHER = "NEITHER"
JUDGE_PROMPT = (
    "You read a support chat between a customer and an agent of a cafe chain. Two categories were proposed for it. Decide "
    f"which one fits what the customer wanted, or {NEITHER} if both are wrong. Reply with one line of this list only:\n\n{{context}}"
)
