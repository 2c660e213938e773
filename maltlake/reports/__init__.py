"""Analyst reports built on the listings and the gold counts."""
