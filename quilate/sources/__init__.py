"""Readers and writers for tables with declared schemas, workbooks, file trees and job outputs."""
