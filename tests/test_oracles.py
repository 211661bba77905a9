"""Reports against independent DuckDB SQL over the same tables, row for row and bit for bit."""

import os

import pytest

from rosterlens.plans import (
    quality,
    quality_sql,
    recruitment,
    recruitment_sql,
    refresh,
    roster,
    roster_sql,
    statistics,
    statistics_sql,
    teams,
    teams_sql,
)
from tests.oracle import assert_same_rows

CASES = {
    "active_memberships": (roster.active_memberships, roster_sql.ACTIVE_MEMBERSHIPS_SQL),
    "clean_roster": (roster.clean_roster, roster_sql.PEOPLE_SQL),
    "area_stats": (roster.area_stats, roster_sql.AREA_STATS_SQL),
    "area_share_summary": (roster.area_share_summary, roster_sql.AREA_SHARE_SUMMARY_SQL),
    "monthly_totals": (roster.monthly_totals, roster_sql.MONTHLY_TOTALS_SQL),
    "member_type_stats": (roster.member_type_stats, roster_sql.MEMBER_TYPE_STATS_SQL),
    "label_mix_by_area": (roster.label_mix_by_area, roster_sql.LABEL_MIX_BY_AREA_SQL),
    "latest_area_shares": (roster.latest_area_shares, roster_sql.LATEST_AREA_SHARES_SQL),
    "area_share_trend": (roster.area_share_trend, roster_sql.AREA_SHARE_TREND_SQL),
    "area_share_change": (roster.area_share_change, roster_sql.AREA_SHARE_CHANGE_SQL),
    "area_role_stats": (roster.area_role_stats, roster_sql.AREA_ROLE_STATS_SQL),
    "role_stats": (roster.role_stats, roster_sql.ROLE_STATS_SQL),
    "role_stats_substring": (roster.role_stats_substring, roster_sql.ROLE_STATS_SUBSTRING_SQL),
    "role_stats_token": (roster.role_stats_token, roster_sql.ROLE_STATS_TOKEN_SQL),
    "role_vocabulary": (roster.role_vocabulary, roster_sql.ROLE_VOCABULARY_SQL),
    "person_role_matches": (roster.person_role_matches, roster_sql.PERSON_ROLE_MATCHES_SQL),
    "role_share_trend": (roster.role_share_trend, roster_sql.ROLE_SHARE_TREND_SQL),
    "latest_role_shares": (roster.latest_role_shares, roster_sql.LATEST_ROLE_SHARES_SQL),
    "latest_area_role_shares": (roster.latest_area_role_shares, roster_sql.LATEST_AREA_ROLE_SHARES_SQL),
    "name_labels": (roster.name_labels, roster_sql.NAME_LABELS_SQL),
    "lexicon_coverage": (roster.lexicon_coverage, roster_sql.LEXICON_COVERAGE_SQL),
    "unknown_first_names": (roster.unknown_first_names, roster_sql.UNKNOWN_FIRST_NAMES_SQL),
    "override_conflicts": (roster.override_conflicts, roster_sql.OVERRIDE_CONFLICTS_SQL),
    "joiners_leavers": (roster.joiners_leavers, roster_sql.JOINERS_LEAVERS_SQL),
    "team_members": (teams.team_members, teams_sql.TEAM_MEMBERS_SQL),
    "team_crosstab": (teams.team_crosstab, teams_sql.TEAM_CROSSTAB_SQL),
    "women_per_team": (teams.women_per_team, teams_sql.WOMEN_PER_TEAM_SQL),
    "women_per_team_by_role": (teams.women_per_team_by_role, teams_sql.WOMEN_PER_TEAM_BY_ROLE_SQL),
    "team_label_counts": (teams.team_label_counts, teams_sql.TEAM_LABEL_COUNTS_SQL),
    "team_crosstab_history": (teams.team_crosstab_history, teams_sql.TEAM_CROSSTAB_HISTORY_SQL),
    "team_size_distribution": (teams.team_size_distribution, teams_sql.TEAM_SIZE_DISTRIBUTION_SQL),
    "role_share_change": (roster.role_share_change, roster_sql.ROLE_SHARE_CHANGE_SQL),
    "best_applicant_row": (recruitment.best_applicant_row, recruitment_sql.BEST_APPLICANT_ROW_SQL),
    "recruitment_merge": (recruitment.recruitment_merge, recruitment_sql.RECRUITMENT_MERGE_SQL),
    "recruitment_csv_round_trip": (recruitment.recruitment_csv_round_trip, recruitment_sql.RECRUITMENT_MERGE_SQL),
    "posting_shares": (recruitment.posting_shares, recruitment_sql.POSTING_SHARES_SQL),
    "recruitment_yearly": (recruitment.recruitment_yearly, recruitment_sql.RECRUITMENT_YEARLY_SQL),
    "applicant_validation": (recruitment.applicant_validation, recruitment_sql.APPLICANT_VALIDATION_SQL),
    "admission_share": (statistics.admission_share, statistics_sql.ADMISSION_SHARE_SQL),
    "company_comparison": (statistics.company_comparison, statistics_sql.COMPANY_COMPARISON_SQL),
    "stat_document_validation": (statistics.stat_document_validation, statistics_sql.STAT_DOCUMENT_VALIDATION_SQL),
    "stat_cube_rows": (statistics.stat_cube_rows, statistics_sql.STAT_CUBE_ROWS_SQL),
    "cube_slice": (statistics.cube_slice, statistics_sql.CUBE_SLICE_SQL),
    "cube_sex_pivot": (statistics.cube_sex_pivot, statistics_sql.CUBE_SEX_PIVOT_SQL),
    "occupation_share_by_age": (statistics.occupation_share_by_age, statistics_sql.OCCUPATION_SHARE_BY_AGE_SQL),
    "occupation_share_yearly": (statistics.occupation_share_yearly, statistics_sql.OCCUPATION_SHARE_YEARLY_SQL),
    "admission_vs_workforce": (statistics.admission_vs_workforce, statistics_sql.ADMISSION_VS_WORKFORCE_SQL),
    "roster_validation": (quality.roster_validation, quality_sql.ROSTER_VALIDATION_SQL),
    "duplicate_roster_rows": (quality.duplicate_roster_rows, quality_sql.DUPLICATE_ROSTER_ROWS_SQL),
    "person_multi_email": (quality.person_multi_email, quality_sql.PERSON_MULTI_EMAIL_SQL),
    "months_to_load": (refresh.months_to_load, quality_sql.MONTHS_TO_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables beside the scale folders")
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), odd, sql)
