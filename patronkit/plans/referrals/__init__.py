"""Referral campaign eligibility, payouts and staff follow-ups."""
