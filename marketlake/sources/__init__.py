"""Marketplace API sources: feed definitions, landed pages and raw tables."""
