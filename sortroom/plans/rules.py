"""Jobs that mine and publish triage rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.operators.rule_matching import BODY, SENDER
from sortroom.operators.rule_mining import mine_rules
from sortroom.plans.report import JobReport, count_where, report
from sortroom.run import Run
from sortroom.schemas import TRIAGE_RULES
from sortroom.workspace import Workspace


def export_rules(workspace: Workspace, run: Run) -> JobReport:
    """Mine rules using the curated candidate terms as keywords, overwriting the previous rules."""
    rules = mine_rules(workspace.emails.read(), workspace.candidate_terms.read())
    return _publish(
        workspace, rules.select(TRIAGE_RULES.names), run.step("export-rules")
    )


def distill_rules(workspace: Workspace, run: Run) -> JobReport:
    """Mine rules for the saved model's classes, using its most important terms as keywords."""
    model = workspace.models.load()
    candidates = model.important_terms(workspace.spark)
    rules = mine_rules(workspace.emails.read(), candidates, model.categories)
    return _publish(workspace, rules, run.step("distill"))


def _publish(workspace: Workspace, rules: DataFrame, run: Run) -> JobReport:
    written = workspace.mined_rules.replace(rules, run)
    match_on = F.col("match_on")
    counters = count_where(
        written, sender_rules=match_on == SENDER, body_rules=match_on == BODY
    )
    return report(run, written, **counters)
