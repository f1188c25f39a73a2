SELECT * FROM corporate_actions
